SELECT city, count(DISTINCT state_province_id) AS states, count(*) AS addresses
FROM addresses WHERE city IS NOT NULL GROUP BY city HAVING count(DISTINCT state_province_id) > 1
