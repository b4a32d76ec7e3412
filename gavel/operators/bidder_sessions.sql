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
),
gaps AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY customer_id ORDER BY ts, seq) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh
  FROM clean WHERE kind = 'bid'),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY customer_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS session FROM gaps)
SELECT customer_id, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS bid_calls,
       count(DISTINCT product_id) AS products, count(*) FILTER (WHERE amount IS NULL) AS automatic_calls
FROM numbered GROUP BY customer_id, session
