WITH a AS (SELECT DISTINCT ON (auction_id) * FROM auctions ORDER BY auction_id),
elig AS (SELECT product_id, list_price FROM products
         WHERE sell_end_date IS NULL AND discontinued_date IS NULL
           AND product_id IN (SELECT product_id FROM inventory WHERE location_id = 6
                              GROUP BY product_id HAVING sum(quantity) > 0))
SELECT e.product_id, e.list_price,
       CAST((SELECT sum(quantity) FROM inventory i WHERE i.product_id = e.product_id AND location_id = 6) AS BIGINT) AS stock,
       (SELECT count(*) FROM a WHERE a.product_id = e.product_id AND a.status <> 'Active') AS past_auctions
FROM elig e
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.product_id = e.product_id AND a.status = 'Active')
