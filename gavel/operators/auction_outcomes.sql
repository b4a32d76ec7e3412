WITH a AS (SELECT DISTINCT ON (auction_id) * FROM auctions ORDER BY auction_id), b AS (SELECT DISTINCT ON (bid_id) * FROM bids ORDER BY bid_id),
c AS (SELECT auction_id, count(*) AS bids, count(DISTINCT customer_id) AS bidders, max(bid_amount) AS high_bid
      FROM b GROUP BY auction_id)
SELECT a.auction_id, a.product_id, a.status, COALESCE(c.bids, 0) AS bids, COALESCE(c.bidders, 0) AS bidders,
       c.high_bid,
       CASE WHEN p.list_price <> 0 THEN CAST(c.high_bid AS DOUBLE) / CAST(p.list_price AS DOUBLE) END AS high_to_list,
       w.customer_id AS winner_customer_id,
       (a.status = 'Closed' AND w.customer_id IS NOT NULL) AS sold
FROM a LEFT JOIN c ON c.auction_id = a.auction_id
LEFT JOIN products p ON p.product_id = a.product_id
LEFT JOIN b w ON w.bid_id = a.winner_bid
