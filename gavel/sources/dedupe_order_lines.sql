SELECT DISTINCT ON (order_detail_id) order_id, order_detail_id, carrier_tracking_number, order_qty,
       product_id, special_offer_id, unit_price, unit_price_discount, modified_date
FROM order_details ORDER BY order_detail_id
