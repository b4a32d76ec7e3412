WITH once AS (SELECT DISTINCT ON (seq) * FROM commands ORDER BY seq),
norm AS (SELECT *, lower(regexp_replace(kind, '^[ \t]+|[ \t]+$', '', 'g')) AS nk FROM once),
clean AS (
  SELECT seq, ts, received_at, nk AS kind, product_id, customer_id, amount, expire_date,
         start_time, end_time, active
  FROM norm
  WHERE kind IS NOT NULL AND nk IN ('add', 'bid', 'cancel', 'history', 'close')
    AND NOT (nk IN ('add', 'bid', 'cancel') AND product_id IS NULL)
    AND NOT (nk = 'bid' AND customer_id IS NULL)
    AND NOT (nk = 'history' AND (customer_id IS NULL OR start_time IS NULL OR end_time IS NULL))
), bounds AS (
  SELECT product_id,
         CAST(round(list_price * CASE WHEN make_flag = false THEN 0.75 ELSE 0.50 END, 4) AS DECIMAL(19,4)) AS floor_price,
         CAST(round(list_price * CAST(COALESCE((SELECT max_price_ratio FROM threshold ORDER BY threshold_id DESC LIMIT 1), 1.0) AS DECIMAL(20,10)), 4) AS DECIMAL(19,4)) AS cap_price
  FROM products)
SELECT c.seq, c.product_id,
       CAST(CASE WHEN c.amount IS NULL THEN b.floor_price
                 WHEN greatest(c.amount, b.floor_price) > b.cap_price THEN b.cap_price - COALESCE((SELECT min_increase FROM threshold ORDER BY threshold_id DESC LIMIT 1), 0.05)
                 ELSE greatest(c.amount, b.floor_price) END AS DECIMAL(19,4)) AS opening_price
FROM clean c JOIN bounds b ON b.product_id = c.product_id WHERE c.kind = 'add'
