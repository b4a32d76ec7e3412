SELECT auction_id, bid_id, customer_id, bid_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY auction_id ORDER BY bid_amount DESC, bid_id) AS rn FROM (SELECT DISTINCT ON (bid_id) * FROM bids ORDER BY bid_id))
WHERE rn = 1
