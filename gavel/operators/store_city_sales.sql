WITH store_rows AS (
  SELECT c.store_id, a.city, h.order_id, h.sub_total
  FROM order_headers h
  JOIN customer_accounts c ON c.customer_id = h.customer_id
  JOIN entity_addresses ea ON ea.business_entity_id = c.store_id
  JOIN addresses a ON a.address_id = ea.address_id
  JOIN state_provinces sp ON sp.state_province_id = a.state_province_id
  WHERE sp.country_region_code = 'US' AND h.status IN (2, 5) AND c.store_id IS NOT NULL),
top AS (
  SELECT store_id, city, CAST(sum(sub_total) AS DECIMAL(19,4)) AS store_sales FROM store_rows
  GROUP BY store_id, city ORDER BY store_sales DESC, store_id, city NULLS FIRST LIMIT 30)
SELECT city, count(DISTINCT store_id) AS stores, count(DISTINCT order_id) AS orders,
       CAST(sum(sub_total) AS DECIMAL(19,4)) AS store_sales
FROM store_rows GROUP BY city
