WITH RECURSIVE contacts AS (
    SELECT customer_id, kind, lower(rtrim(contact, ' ')) AS contact
    FROM customers UNPIVOT (contact FOR kind IN (email, phone, address))
),
spokes AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY kind, contact) AS b
    FROM contacts
    WHERE contact <> ''
),
links AS (
    SELECT a, b FROM spokes UNION SELECT b, a FROM spokes
),
reached AS (
    SELECT customer_id, customer_id AS origin FROM customers
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id AND b > origin
),
labelled AS (
    SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labelled
