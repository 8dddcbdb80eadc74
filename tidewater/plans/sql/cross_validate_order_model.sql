WITH u AS (SELECT *, CAST(('0x' || substr(md5('42:' || order_id), 1, 8))::UBIGINT % 5 AS INTEGER) AS fold FROM (SELECT order_id, CASE WHEN regexp_full_match(trim(quantity), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(quantity) AS DOUBLE)) THEN TRY_CAST(trim(quantity) AS DOUBLE) END AS quantity, CASE WHEN regexp_full_match(trim(total_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(total_price) AS DOUBLE)) THEN TRY_CAST(trim(total_price) AS DOUBLE) END AS total_price FROM (SELECT * FROM bronze_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND total_price IS NOT NULL AND order_date IS NOT NULL) s) x WHERE quantity IS NOT NULL AND total_price IS NOT NULL),
 folds AS (SELECT DISTINCT fold FROM u),
 lines AS (SELECT f.fold, count(*) AS train_rows, var_pop(u.quantity) AS vx, covar_pop(u.quantity, u.total_price) AS cxy, avg(u.quantity) AS mx, avg(u.total_price) AS my
           FROM folds f JOIN u ON u.fold <> f.fold GROUP BY f.fold),
 l2 AS (SELECT fold, train_rows, CASE WHEN vx > 0 THEN cxy / vx ELSE 0.0 END AS slope, mx, my FROM lines),
 l3 AS (SELECT fold, train_rows, slope, my - slope * mx AS intercept FROM l2),
 sc AS (SELECT l3.*, u.total_price AS y, l3.slope * u.quantity + l3.intercept AS p FROM u JOIN l3 USING (fold)),
 e AS (SELECT fold, train_rows, slope, intercept, count(*) AS n, avg((y - p) * (y - p)) AS mse, avg(abs(y - p)) AS mae, sum((y - p) * (y - p)) AS sse, var_pop(y) * count(*) AS sst FROM sc GROUP BY ALL)
SELECT fold, train_rows, n AS test_rows, slope, intercept, sqrt(mse) AS rmse, mae,
  CASE WHEN sst > 0 THEN 1 - sse / sst WHEN sse = 0 THEN 1.0 ELSE 0.0 END AS r2 FROM e
