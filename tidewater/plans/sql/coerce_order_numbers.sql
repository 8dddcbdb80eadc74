SELECT order_id, customer_id, product_id, CASE WHEN regexp_full_match(trim(quantity), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(quantity) AS DOUBLE)) THEN TRY_CAST(trim(quantity) AS DOUBLE) END AS quantity, CASE WHEN regexp_full_match(trim(total_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(total_price) AS DOUBLE)) THEN TRY_CAST(trim(total_price) AS DOUBLE) END AS total_price, order_date
FROM (SELECT * FROM bronze_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND total_price IS NOT NULL AND order_date IS NOT NULL) s
