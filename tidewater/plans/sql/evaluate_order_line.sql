WITH sp AS (WITH u AS (SELECT * FROM (SELECT order_id, CASE WHEN regexp_full_match(trim(quantity), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(quantity) AS DOUBLE)) THEN TRY_CAST(trim(quantity) AS DOUBLE) END AS quantity, CASE WHEN regexp_full_match(trim(total_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(total_price) AS DOUBLE)) THEN TRY_CAST(trim(total_price) AS DOUBLE) END AS total_price FROM (SELECT * FROM bronze_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND total_price IS NOT NULL AND order_date IS NOT NULL) s) x WHERE quantity IS NOT NULL AND total_price IS NOT NULL), r AS (SELECT *, row_number() OVER (ORDER BY md5('42:' || order_id), order_id, quantity, total_price) AS rn, count(*) OVER () AS n FROM u) SELECT order_id, quantity, total_price, rn <= ceil(0.2 * n) AS is_test FROM r), t AS (SELECT * FROM sp WHERE NOT is_test),
 m AS (SELECT count(*) AS n, avg(quantity) AS mx, avg(total_price) AS my, var_pop(quantity) AS vx, covar_pop(quantity, total_price) AS cxy FROM t),
 line AS (SELECT n AS train_rows, CASE WHEN vx > 0 THEN cxy / vx ELSE 0.0 END AS slope, my - (CASE WHEN vx > 0 THEN cxy / vx ELSE 0.0 END) * mx AS intercept FROM m),
 sc AS (SELECT total_price AS y, slope * quantity + intercept AS p FROM sp, line WHERE is_test),
 e AS (SELECT count(*) AS n, avg((y - p) * (y - p)) AS mse, avg(abs(y - p)) AS mae, sum((y - p) * (y - p)) AS sse, var_pop(y) * count(*) AS sst FROM sc)
SELECT n AS test_rows, mse, sqrt(mse) AS rmse, mae,
  CASE WHEN sst > 0 THEN 1 - sse / sst WHEN sse = 0 THEN 1.0 ELSE 0.0 END AS r2 FROM e
