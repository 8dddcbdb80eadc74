WITH m AS (SELECT topic, "partition", "offset", "timestamp", key, value, try(decode(value)) AS txt FROM change_log),
 j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS v FROM m),
 e AS (SELECT *, CASE WHEN json_type(v, '$.payload') = 'OBJECT' THEN json_extract(v, '$.payload') ELSE v END AS env FROM j),
 ev AS (SELECT *, json_extract_string(env, '$.op') AS op,
   CASE WHEN json_type(env, '$.source.lsn') IN ('UBIGINT', 'BIGINT') THEN json_extract(env, '$.source.lsn')::BIGINT END AS lsn,
   CASE WHEN json_type(env, '$.source.ts_ms') IN ('UBIGINT', 'BIGINT') THEN json_extract(env, '$.source.ts_ms')::BIGINT END AS commit_ms,
   CASE WHEN json_type(env, '$.after') <> 'NULL' THEN json_extract(env, '$.after') END AS after,
   CASE WHEN json_type(env, '$.before') <> 'NULL' THEN json_extract(env, '$.before') END AS before FROM e), evt AS (SELECT *, CASE WHEN json_type(CASE WHEN op = 'd' THEN before ELSE after END, '$.order_id') IN ('UBIGINT', 'BIGINT') THEN json_extract(CASE WHEN op = 'd' THEN before ELSE after END, '$.order_id')::BIGINT END AS entity_id FROM ev WHERE topic = 'debezium.public.orders'),
 ok AS (SELECT * FROM evt WHERE op IS NOT NULL AND lsn IS NOT NULL AND entity_id IS NOT NULL),
 latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY lsn DESC, op DESC, after::VARCHAR DESC) AS rn FROM ok) WHERE rn = 1),
 current_orders AS (SELECT CASE WHEN json_type(after, '$.order_id') IN ('UBIGINT', 'BIGINT') THEN json_extract(after, '$.order_id')::BIGINT END AS order_id, CASE WHEN json_type(after, '$.customer_id') IN ('UBIGINT', 'BIGINT') THEN json_extract(after, '$.customer_id')::BIGINT END AS customer_id, CASE WHEN json_type(after, '$.product_id') IN ('UBIGINT', 'BIGINT') THEN json_extract(after, '$.product_id')::BIGINT END AS product_id,
  CASE WHEN json_type(after, '$.quantity') IN ('UBIGINT', 'BIGINT') THEN json_extract(after, '$.quantity')::BIGINT END AS quantity, CASE WHEN json_type(after, '$.total_price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(after, '$.total_price')::DOUBLE END AS total_price, CASE WHEN regexp_full_match(json_extract_string(after, '$.order_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(json_extract_string(after, '$.order_date') AS TIMESTAMP) END AS order_date, lsn AS last_lsn
FROM latest WHERE op <> 'd'),
 exported AS (SELECT DISTINCT order_id, customer_id, product_id, quantity, total_price, order_date FROM (
SELECT *, CASE WHEN order_id IS NULL THEN 'order_id' WHEN customer_id IS NULL THEN 'customer_id'
  WHEN product_id IS NULL THEN 'product_id' WHEN quantity IS NULL THEN 'quantity'
  WHEN total_price IS NULL THEN 'total_price' WHEN order_date IS NULL THEN 'order_date' END AS error
FROM (SELECT CASE WHEN regexp_full_match(trim(order_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(order_id) AS BIGINT) END AS order_id, CASE WHEN regexp_full_match(trim(customer_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(customer_id) AS BIGINT) END AS customer_id, CASE WHEN regexp_full_match(trim(product_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(product_id) AS BIGINT) END AS product_id, CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS BIGINT) END AS quantity, CASE WHEN regexp_full_match(trim(total_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(total_price) AS DOUBLE)) THEN TRY_CAST(trim(total_price) AS DOUBLE) END AS total_price, CASE WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(trim(order_date) AS TIMESTAMP) END AS order_date FROM bronze_orders) t) t WHERE error IS NULL),
 agreed AS (SELECT order_id FROM exported GROUP BY order_id HAVING count(*) = 1)
SELECT order_id, customer_id, product_id, quantity, total_price, order_date, 'changes' AS source FROM current_orders
UNION ALL
SELECT order_id, customer_id, product_id, quantity, total_price, order_date, 'export' AS source FROM exported JOIN agreed USING (order_id)
WHERE order_id NOT IN (SELECT entity_id FROM latest)
