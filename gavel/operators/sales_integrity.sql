SELECT DISTINCT 'order_headers' AS table_name, 'order_without_lines' AS finding, order_id AS key_value
  FROM order_headers WHERE order_id NOT IN (SELECT order_id FROM order_details WHERE order_id IS NOT NULL)
UNION ALL SELECT DISTINCT 'order_details', 'line_without_order', order_id
  FROM order_details WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers)
UNION ALL SELECT DISTINCT 'order_details', 'unknown_product', product_id
  FROM order_details WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT DISTINCT 'order_headers', 'unknown_customer', customer_id
  FROM order_headers WHERE customer_id NOT IN (SELECT customer_id FROM customer_accounts)
UNION ALL SELECT DISTINCT 'entity_addresses', 'unknown_address', address_id
  FROM entity_addresses WHERE address_id NOT IN (SELECT address_id FROM addresses)
UNION ALL SELECT DISTINCT 'addresses', 'unknown_state', CAST(state_province_id AS BIGINT)
  FROM addresses WHERE state_province_id NOT IN (SELECT state_province_id FROM state_provinces)
UNION ALL SELECT DISTINCT 'customer_accounts', 'no_address', e
  FROM (SELECT person_id AS e FROM customer_accounts UNION ALL SELECT store_id FROM customer_accounts)
  WHERE e IS NOT NULL AND e NOT IN (SELECT business_entity_id FROM entity_addresses)
