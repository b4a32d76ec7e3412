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
a AS (SELECT DISTINCT ON (auction_id) * FROM auctions ORDER BY auction_id),
open_a AS (SELECT product_id, max(auction_id) AS auction_id FROM a WHERE status = 'Active' AND product_id IS NOT NULL GROUP BY product_id)
SELECT c.seq, c.product_id, c.customer_id, o.auction_id,
       CASE WHEN c.customer_id NOT IN (SELECT customer_id FROM customer_accounts) THEN 'UNKNOWN_CUSTOMER'
            WHEN o.auction_id IS NULL OR c.ts > a.expire_date OR c.ts > COALESCE((SELECT max_expire_date FROM threshold ORDER BY threshold_id DESC LIMIT 1), TIMESTAMPTZ '2023-11-26 23:59:59+00') THEN 'AUCTION_UNAVAILABLE'
            WHEN c.ts < a.start_date THEN 'TOO_EARLY' ELSE 'PASS' END AS verdict
FROM clean c LEFT JOIN open_a o ON o.product_id = c.product_id LEFT JOIN a ON a.auction_id = o.auction_id
WHERE c.kind = 'bid'
