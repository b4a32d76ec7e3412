SELECT h.customer_id,
       CASE WHEN max(c.store_id) IS NOT NULL THEN 'store' WHEN max(c.person_id) IS NOT NULL THEN 'person'
            ELSE 'unknown' END AS kind,
       count(*) AS orders, min(h.order_date) AS first_order, max(h.order_date) AS last_order,
       CAST(sum(h.sub_total) AS DECIMAL(19,4)) AS total,
       CAST(sum(h.sub_total) AS DOUBLE) / count(*) AS average
FROM order_headers h LEFT JOIN customer_accounts c ON c.customer_id = h.customer_id
WHERE h.status IN (1, 2, 5) GROUP BY h.customer_id
