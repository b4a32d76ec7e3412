SELECT product_id, list_price, make_flag FROM products
WHERE sell_end_date IS NULL AND discontinued_date IS NULL
  AND product_id IN (SELECT product_id FROM inventory WHERE location_id = 6
                     GROUP BY product_id HAVING sum(quantity) > 0)
