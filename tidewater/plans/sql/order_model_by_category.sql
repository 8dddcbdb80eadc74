WITH t AS (SELECT * FROM (SELECT CASE WHEN regexp_full_match(trim(order_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(order_id) AS BIGINT) END AS order_id, CASE WHEN regexp_full_match(trim(customer_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(customer_id) AS BIGINT) END AS customer_id, CASE WHEN regexp_full_match(trim(product_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(product_id) AS BIGINT) END AS product_id, CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS BIGINT) END AS quantity, CASE WHEN regexp_full_match(trim(total_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(total_price) AS DOUBLE)) THEN TRY_CAST(trim(total_price) AS DOUBLE) END AS total_price, CASE WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(trim(order_date) AS TIMESTAMP) END AS order_date FROM bronze_orders) t WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND total_price IS NOT NULL AND order_date IS NOT NULL), j AS (SELECT p.category, t.quantity AS x, t.total_price AS y FROM t JOIN shop_products p USING (product_id) WHERE p.category IS NOT NULL),
 m AS (SELECT category, count(*) AS n, avg(x) AS mx, avg(y) AS my, var_pop(x) AS vx, covar_pop(x, y) AS cxy FROM j GROUP BY category HAVING count(*) >= 10),
 l AS (SELECT category, n, CASE WHEN vx > 0 THEN cxy / vx ELSE 0.0 END AS slope, mx, my FROM m),
 l2 AS (SELECT category, n, slope, my - slope * mx AS intercept FROM l),
 e AS (SELECT l2.category, l2.n, l2.slope, l2.intercept, sum((j.y - (l2.slope * j.x + l2.intercept)) ^ 2) AS sse, var_pop(j.y) * count(*) AS sst FROM l2 JOIN j USING (category) GROUP BY ALL)
SELECT category, n AS rows, slope, intercept, CASE WHEN sst > 0 THEN 1 - sse / sst WHEN sse < 1e-9 THEN 1.0 ELSE 0.0 END AS r2 FROM e
