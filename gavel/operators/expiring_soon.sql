WITH a AS (SELECT DISTINCT ON (auction_id) * FROM auctions ORDER BY auction_id), b AS (SELECT DISTINCT ON (bid_id) * FROM bids ORDER BY bid_id)
SELECT a.auction_id, a.product_id, a.expire_date, count(b.bid_id) AS bids, max(b.bid_amount) AS high_bid
FROM a LEFT JOIN b ON b.auction_id = a.auction_id
WHERE a.status = 'Active' AND a.expire_date >= TIMESTAMPTZ '2023-11-20 00:00:00+00'
  AND a.expire_date < TIMESTAMPTZ '2023-11-21 00:00:00+00'
GROUP BY a.auction_id, a.product_id, a.expire_date
