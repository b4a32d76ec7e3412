WITH a AS (SELECT DISTINCT ON (auction_id) * FROM auctions ORDER BY auction_id), b AS (SELECT DISTINCT ON (bid_id) * FROM bids ORDER BY bid_id)
SELECT a.auction_id, a.product_id, a.end_date, count(*) AS bids, count(DISTINCT b.customer_id) AS bidders,
       max(b.bid_amount) AS high_bid
FROM a JOIN b ON b.auction_id = a.auction_id WHERE a.status = 'Cancelled'
GROUP BY a.auction_id, a.product_id, a.end_date
