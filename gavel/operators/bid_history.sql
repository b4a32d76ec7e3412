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
a AS (SELECT DISTINCT ON (auction_id) * FROM auctions ORDER BY auction_id), b AS (SELECT DISTINCT ON (bid_id) * FROM bids ORDER BY bid_id)
SELECT c.seq, b.bid_id, b.auction_id, a.product_id, b.bid_amount, b.bid_date
FROM clean c JOIN b ON b.customer_id = c.customer_id AND b.bid_date BETWEEN c.start_time AND c.end_time
JOIN a ON a.auction_id = b.auction_id
WHERE c.kind = 'history' AND (NOT COALESCE(c.active, false) OR a.status = 'Active')
