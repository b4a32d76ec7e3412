SELECT p.product_id, CAST(COALESCE(s.q, 0) AS BIGINT) AS stock
FROM products p
LEFT JOIN (SELECT product_id, sum(quantity) AS q FROM inventory WHERE location_id = 6 GROUP BY product_id) s
  ON s.product_id = p.product_id
