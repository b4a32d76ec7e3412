SELECT bid_id, auction_id,
       lag(bid_id) OVER w AS prev_bid_id,
       CAST(bid_amount - lag(bid_amount) OVER w AS DECIMAL(19,4)) AS step,
       (epoch_us(bid_date) - epoch_us(lag(bid_date) OVER w)) / 1000000.0 AS gap_seconds
FROM (SELECT DISTINCT ON (bid_id) * FROM bids ORDER BY bid_id) WINDOW w AS (PARTITION BY auction_id ORDER BY bid_date, bid_id)
