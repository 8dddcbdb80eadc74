SELECT *, CASE WHEN order_id IS NULL THEN 'order_id' WHEN customer_id IS NULL THEN 'customer_id'
  WHEN product_id IS NULL THEN 'product_id' WHEN quantity IS NULL THEN 'quantity'
  WHEN total_price IS NULL THEN 'total_price' WHEN order_date IS NULL THEN 'order_date' END AS error
FROM (SELECT CASE WHEN regexp_full_match(trim(order_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(order_id) AS BIGINT) END AS order_id, CASE WHEN regexp_full_match(trim(customer_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(customer_id) AS BIGINT) END AS customer_id, CASE WHEN regexp_full_match(trim(product_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(product_id) AS BIGINT) END AS product_id, CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS BIGINT) END AS quantity, CASE WHEN regexp_full_match(trim(total_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(total_price) AS DOUBLE)) THEN TRY_CAST(trim(total_price) AS DOUBLE) END AS total_price, CASE WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(trim(order_date) AS TIMESTAMP) END AS order_date FROM bronze_orders) t
