SELECT order_id, quantity, total_price, order_date FROM (SELECT * FROM bronze_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND total_price IS NOT NULL AND order_date IS NOT NULL) s
WHERE customer_id = '1'
  AND CASE WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(trim(order_date) AS TIMESTAMP) END >= TIMESTAMP '2024-01-01 00:00:00' AND CASE WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(trim(order_date) AS TIMESTAMP) END < TIMESTAMP '2025-01-01 00:00:00'
