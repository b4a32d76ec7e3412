WITH lines AS (SELECT DISTINCT ON (order_detail_id) * FROM order_details ORDER BY order_detail_id),
baskets AS (SELECT DISTINCT order_id, product_id FROM lines),
sold AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id),
pairs AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
  FROM baskets x JOIN baskets y ON x.order_id = y.order_id AND x.product_id < y.product_id
  GROUP BY ALL HAVING count(*) >= 5)
SELECT product_a, product_b, pairs.orders, a.orders AS orders_a, b.orders AS orders_b
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b
