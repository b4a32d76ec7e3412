WITH a AS (SELECT DISTINCT ON (auction_id) * FROM auctions ORDER BY auction_id), b AS (SELECT DISTINCT ON (bid_id) * FROM bids ORDER BY bid_id)
SELECT a.auction_id, a.product_id, a.start_date, min(b.bid_date) AS first_bid_date,
       (epoch_us(min(b.bid_date)) - epoch_us(a.start_date)) / 3600000000.0 AS wait_hours
FROM a JOIN b ON b.auction_id = a.auction_id GROUP BY a.auction_id, a.product_id, a.start_date
