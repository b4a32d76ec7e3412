WITH lines AS (SELECT DISTINCT ON (order_detail_id) * FROM order_details ORDER BY order_detail_id),
margins AS (
  SELECT h.order_date, sp.country_region_code, sp.state_province_id, a.city, l.unit_price - p.standard_cost AS m
  FROM order_headers h
  JOIN lines l ON l.order_id = h.order_id
  JOIN customer_accounts c ON c.customer_id = h.customer_id
  JOIN entity_addresses ea ON ea.business_entity_id = c.person_id
  JOIN addresses a ON a.address_id = ea.address_id
  JOIN state_provinces sp ON sp.state_province_id = a.state_province_id
  JOIN products p ON p.product_id = l.product_id
  WHERE h.status IN (1, 2, 5) AND p.sell_end_date IS NULL)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, city, count(*) AS lines, sum(m) AS margin
FROM margins WHERE country_region_code = 'US' GROUP BY ALL
