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
open_a AS (SELECT product_id, max(auction_id) AS auction_id FROM a WHERE status = 'Active' AND product_id IS NOT NULL GROUP BY product_id),
c AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ts, seq) AS rn FROM clean WHERE kind = 'cancel')
SELECT c.seq, c.product_id,
       CASE WHEN c.rn = 1 AND o.auction_id IS NOT NULL THEN 'CANCELLED' ELSE 'NOT_IN_AUCTION' END AS verdict,
       CASE WHEN c.rn = 1 THEN o.auction_id END AS auction_id,
       CASE WHEN c.rn = 1 AND o.auction_id IS NOT NULL THEN c.ts END AS ended_at
FROM c LEFT JOIN open_a o ON o.product_id = c.product_id
