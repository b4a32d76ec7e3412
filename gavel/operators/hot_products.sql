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
x AS (SELECT product_id, count(*) AS calls, count(*) FILTER (WHERE kind = 'bid') AS bids
      FROM clean WHERE kind IN ('add', 'bid', 'cancel') GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY calls DESC, product_id) AS INTEGER) AS rank, product_id, calls, bids,
       calls / (SELECT count(*) FROM clean WHERE kind IN ('add', 'bid', 'cancel'))::DOUBLE AS share
FROM x ORDER BY calls DESC, product_id LIMIT 10
