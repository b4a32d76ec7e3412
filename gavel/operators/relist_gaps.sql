SELECT product_id, auction_id, prev_auction_id, prev_status,
       (epoch_us(start_date) - epoch_us(prev_end)) / 3600000000.0 AS gap_hours
FROM (SELECT *, lag(auction_id) OVER w AS prev_auction_id, lag(status) OVER w AS prev_status,
             lag(end_date) OVER w AS prev_end
      FROM (SELECT DISTINCT ON (auction_id) * FROM auctions ORDER BY auction_id) WHERE product_id IS NOT NULL
      WINDOW w AS (PARTITION BY product_id ORDER BY start_date, auction_id))
WHERE prev_auction_id IS NOT NULL
