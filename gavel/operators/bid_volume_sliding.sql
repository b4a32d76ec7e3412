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
)
SELECT product_id, time_bucket(INTERVAL 15 MINUTE, ts) - k * INTERVAL 15 MINUTE AS window_start,
       time_bucket(INTERVAL 15 MINUTE, ts) - k * INTERVAL 15 MINUTE + INTERVAL 60 MINUTE AS window_end,
       count(*) AS bid_calls, count(*) FILTER (WHERE amount IS NULL) AS automatic_calls, sum(amount) AS explicit_sum
FROM clean, range(4) AS r(k) WHERE kind = 'bid' GROUP BY ALL
