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
SELECT seq, product_id, greatest(ts, COALESCE((SELECT min_start_date FROM threshold ORDER BY threshold_id DESC LIMIT 1), TIMESTAMPTZ '2023-11-13 00:00:00+00')) AS start_date,
       COALESCE(expire_date, greatest(ts, COALESCE((SELECT min_start_date FROM threshold ORDER BY threshold_id DESC LIMIT 1), TIMESTAMPTZ '2023-11-13 00:00:00+00')) + INTERVAL 7 DAY) AS expire_date,
       CASE WHEN ts > COALESCE((SELECT max_expire_date FROM threshold ORDER BY threshold_id DESC LIMIT 1), TIMESTAMPTZ '2023-11-26 23:59:59+00') THEN 'CAMPAIGN_OVER'
            WHEN expire_date < COALESCE((SELECT min_start_date FROM threshold ORDER BY threshold_id DESC LIMIT 1), TIMESTAMPTZ '2023-11-13 00:00:00+00') THEN 'EXPIRY_BEFORE_CAMPAIGN'
            WHEN expire_date < ts THEN 'EXPIRY_IN_PAST' ELSE 'OK' END AS date_verdict
FROM clean WHERE kind = 'add'
