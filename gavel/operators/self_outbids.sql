SELECT bid_id, auction_id, customer_id, bid_amount, prev_amount FROM (
  SELECT *, lag(customer_id) OVER w AS prev_customer, lag(bid_amount) OVER w AS prev_amount
  FROM (SELECT DISTINCT ON (bid_id) * FROM bids ORDER BY bid_id) WINDOW w AS (PARTITION BY auction_id ORDER BY bid_date, bid_id))
WHERE prev_customer = customer_id
