WITH roles AS (
  SELECT customer_id, 'person' AS role, person_id AS entity_id FROM customer_accounts WHERE person_id IS NOT NULL
  UNION ALL
  SELECT customer_id, 'store', store_id FROM customer_accounts WHERE store_id IS NOT NULL)
SELECT DISTINCT customer_id, role, a.address_id, a.city, a.state_province_id, sp.country_region_code
FROM roles JOIN entity_addresses ea ON ea.business_entity_id = entity_id
JOIN addresses a ON a.address_id = ea.address_id
LEFT JOIN state_provinces sp ON sp.state_province_id = a.state_province_id
