WITH d AS (SELECT order_id, customer_id, product_id, quantity, total_price, order_date, count(*) AS copies
           FROM (SELECT * FROM bronze_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND total_price IS NOT NULL AND order_date IS NOT NULL) s GROUP BY ALL),
     k AS (SELECT order_id FROM d GROUP BY order_id HAVING count(*) = 1)
SELECT d.* FROM d JOIN k USING (order_id)
