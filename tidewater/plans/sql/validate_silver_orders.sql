WITH s AS (SELECT * FROM bronze_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND total_price IS NOT NULL AND order_date IS NOT NULL),
 st AS (SELECT count(*) AS rows, count(*) FILTER (WHERE order_id IS NULL) AS nulls,
   (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM s WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS repeats FROM s),
 r AS (SELECT * FROM quality_rules WHERE suite_name = 'default')
SELECT r.rule_order, r.expectation_type AS rule, r.kwargs.column AS "column",
  CASE r.expectation_type
    WHEN 'expect_table_row_count_to_be_between' THEN (st.rows >= coalesce(r.kwargs.min_value, st.rows) AND st.rows <= coalesce(r.kwargs.max_value, st.rows))
    WHEN 'expect_column_values_to_not_be_null' THEN st.nulls = 0
    ELSE st.repeats = 0 END AS success,
  CAST(CASE r.expectation_type WHEN 'expect_table_row_count_to_be_between' THEN st.rows
    WHEN 'expect_column_values_to_not_be_null' THEN st.nulls ELSE st.repeats END AS BIGINT) AS observed,
  CAST(CASE r.expectation_type WHEN 'expect_table_row_count_to_be_between' THEN 0
    WHEN 'expect_column_values_to_not_be_null' THEN st.nulls ELSE st.repeats END AS BIGINT) AS unexpected_count
FROM r, st
