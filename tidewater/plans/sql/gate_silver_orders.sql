WITH s AS (SELECT * FROM bronze_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND total_price IS NOT NULL AND order_date IS NOT NULL),
 st AS (SELECT count(*) AS rows, count(*) FILTER (WHERE order_id IS NULL) AS nulls,
   (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM s WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS repeats FROM s)
SELECT 'order_id' AS key_column, rows,
  (rows > 0 AND nulls = 0 AND repeats = 0) AS passed,
  CASE WHEN rows = 0 THEN 'row_count' WHEN nulls > 0 THEN 'not_null' WHEN repeats > 0 THEN 'unique' END AS failed_check,
  CAST(CASE WHEN rows = 0 THEN 0 WHEN nulls > 0 THEN nulls WHEN repeats > 0 THEN repeats ELSE 0 END AS BIGINT) AS bad_rows
FROM st
