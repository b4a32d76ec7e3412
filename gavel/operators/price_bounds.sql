WITH bounds AS (
  SELECT product_id,
         CAST(round(list_price * CASE WHEN make_flag = false THEN 0.75 ELSE 0.50 END, 4) AS DECIMAL(19,4)) AS floor_price,
         CAST(round(list_price * CAST(COALESCE((SELECT max_price_ratio FROM threshold ORDER BY threshold_id DESC LIMIT 1), 1.0) AS DECIMAL(20,10)), 4) AS DECIMAL(19,4)) AS cap_price
  FROM products)
SELECT * FROM bounds
