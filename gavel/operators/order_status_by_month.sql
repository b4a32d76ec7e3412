SELECT CAST(date_trunc('month', order_date AT TIME ZONE 'UTC') AS DATE) AS month, status,
       count(*) AS orders, CAST(sum(sub_total) AS DECIMAL(19,4)) AS sub_total
FROM order_headers GROUP BY ALL
