SELECT location_id,
       count(DISTINCT CASE WHEN quantity > 0 THEN product_id END) AS products_in_stock,
       CAST(sum(quantity) AS BIGINT) AS units,
       count(*) FILTER (WHERE quantity = 0) AS empty_rows
FROM inventory GROUP BY location_id
