WITH baskets AS (
    SELECT DISTINCT order_id, item_id FROM order_lines WHERE quantity > 0
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS holders FROM baskets
)
SELECT
    a.item_id AS item_a, b.item_id AS item_b, count(*) AS order_count,
    count(*) / a.holders AS confidence_ab, count(*) / b.holders AS confidence_ba,
    count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.holders * b.holders) AS lift
FROM counted AS a
JOIN counted AS b ON a.order_id = b.order_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.holders, b.holders
HAVING count(*) >= 5
