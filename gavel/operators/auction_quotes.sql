WITH bounds AS (
  SELECT product_id,
         CAST(round(list_price * CASE WHEN make_flag = false THEN 0.75 ELSE 0.50 END, 4) AS DECIMAL(19,4)) AS floor_price,
         CAST(round(list_price * CAST(COALESCE((SELECT max_price_ratio FROM threshold ORDER BY threshold_id DESC LIMIT 1), 1.0) AS DECIMAL(20,10)), 4) AS DECIMAL(19,4)) AS cap_price
  FROM products),
a AS (SELECT DISTINCT ON (auction_id) * FROM auctions ORDER BY auction_id), b AS (SELECT DISTINCT ON (bid_id) * FROM bids ORDER BY bid_id),
h AS (SELECT auction_id, max(bid_amount) AS high_bid FROM b GROUP BY auction_id)
SELECT a.auction_id, a.product_id, h.high_bid,
       CAST(CASE WHEN h.high_bid IS NULL THEN a.initial_bid_price ELSE h.high_bid + COALESCE((SELECT min_increase FROM threshold ORDER BY threshold_id DESC LIMIT 1), 0.05) END AS DECIMAL(19,4)) AS next_auto_bid,
       bounds.cap_price,
       NOT COALESCE(CASE WHEN h.high_bid IS NULL THEN a.initial_bid_price ELSE h.high_bid + COALESCE((SELECT min_increase FROM threshold ORDER BY threshold_id DESC LIMIT 1), 0.05) END > bounds.cap_price, false) AS auto_fits
FROM a LEFT JOIN h ON h.auction_id = a.auction_id LEFT JOIN bounds ON bounds.product_id = a.product_id
WHERE a.status = 'Active'
