WITH a AS (SELECT DISTINCT ON (auction_id) * FROM auctions ORDER BY auction_id),
w AS (SELECT auction_id, bid_id FROM (
  SELECT *, row_number() OVER (PARTITION BY auction_id ORDER BY bid_amount DESC, bid_id) AS rn FROM (SELECT DISTINCT ON (bid_id) * FROM bids ORDER BY bid_id)) WHERE rn = 1),
x AS (SELECT a.*, w.bid_id AS w_bid,
             (a.status = 'Active' AND a.expire_date < TIMESTAMPTZ '2023-11-24 00:00:00+00') AS c
      FROM a LEFT JOIN w ON w.auction_id = a.auction_id)
SELECT auction_id, product_id, start_date, expire_date,
       CASE WHEN c THEN TIMESTAMPTZ '2023-11-24 00:00:00+00' ELSE end_date END AS end_date,
       initial_bid_price, CASE WHEN c THEN 'Closed' ELSE status END AS status,
       CASE WHEN c THEN w_bid ELSE winner_bid END AS winner_bid, COALESCE(c, false) AS closed_now
FROM x
