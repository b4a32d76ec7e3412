WITH lines AS (SELECT DISTINCT ON (order_detail_id) * FROM order_details ORDER BY order_detail_id),
margin_rows AS (
  SELECT a.city, l.unit_price - p.standard_cost AS m
  FROM order_headers h
  JOIN lines l ON l.order_id = h.order_id
  JOIN customer_accounts c ON c.customer_id = h.customer_id
  JOIN entity_addresses ea ON ea.business_entity_id = c.person_id
  JOIN addresses a ON a.address_id = ea.address_id
  JOIN state_provinces sp ON sp.state_province_id = a.state_province_id
  JOIN products p ON p.product_id = l.product_id
  WHERE sp.country_region_code = 'US' AND h.status IN (1, 2, 5) AND p.sell_end_date IS NULL
    AND h.order_date >= (SELECT max(order_date) FROM order_headers) - INTERVAL 1 YEAR),
margins AS (SELECT city, CAST(sum(m) AS DECIMAL(19,4)) AS total_gross_margin FROM margin_rows GROUP BY city)
SELECT * FROM margins
