WITH t AS (SELECT * FROM (SELECT CASE WHEN regexp_full_match(trim(order_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(order_id) AS BIGINT) END AS order_id, CASE WHEN regexp_full_match(trim(customer_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(customer_id) AS BIGINT) END AS customer_id, CASE WHEN regexp_full_match(trim(product_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(product_id) AS BIGINT) END AS product_id, CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS BIGINT) END AS quantity, CASE WHEN regexp_full_match(trim(total_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(total_price) AS DOUBLE)) THEN TRY_CAST(trim(total_price) AS DOUBLE) END AS total_price, CASE WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(trim(order_date) AS TIMESTAMP) END AS order_date FROM bronze_orders) t WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND total_price IS NOT NULL AND order_date IS NOT NULL), a AS (SELECT customer_id, count(*) AS lines, sum(total_price) AS revenue, min(order_date) AS first_order, max(order_date) AS last_order FROM t GROUP BY customer_id)
SELECT c.customer_id, c.name, coalesce(a.lines, 0) AS lines, coalesce(a.revenue, 0.0) AS revenue, a.first_order, a.last_order
FROM shop_customers c LEFT JOIN a USING (customer_id)
