SELECT product_id, count(*) AS auctions,
       count(*) FILTER (WHERE status = 'Active') AS active,
       count(*) FILTER (WHERE status = 'Closed') AS closed,
       count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
       count(*) FILTER (WHERE status NOT IN ('Active', 'Closed', 'Cancelled')) AS other_status,
       count(*) FILTER (WHERE status = 'Closed' AND winner_bid IS NOT NULL) AS closed_with_winner,
       min(start_date) AS first_start, max(end_date) AS last_end
FROM (SELECT DISTINCT ON (auction_id) * FROM auctions ORDER BY auction_id) WHERE product_id IS NOT NULL GROUP BY product_id
