SELECT
    lower(rtrim(location, ' ')) AS location_key,
    lower(rtrim(category, ' ')) AS category_key,
    count(*) AS item_count,
    count(DISTINCT restaurant_id) AS restaurant_count,
    min(price) AS min_price,
    CAST((quantile_disc(price, 0.5) - quantile_disc(-price, 0.5)) * 0.5 AS DECIMAL(11, 3))
        AS median_price,
    max(price) AS max_price
FROM menu_items
JOIN restaurants USING (restaurant_id)
GROUP BY ALL
