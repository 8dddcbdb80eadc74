WITH m AS (SELECT topic, "partition", "offset", "timestamp", key, value, try(decode(value)) AS txt FROM change_log),
 j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS v FROM m),
 e AS (SELECT *, CASE WHEN json_type(v, '$.payload') = 'OBJECT' THEN json_extract(v, '$.payload') ELSE v END AS env FROM j),
 ev AS (SELECT *, json_extract_string(env, '$.op') AS op,
   CASE WHEN json_type(env, '$.source.lsn') IN ('UBIGINT', 'BIGINT') THEN json_extract(env, '$.source.lsn')::BIGINT END AS lsn,
   CASE WHEN json_type(env, '$.source.ts_ms') IN ('UBIGINT', 'BIGINT') THEN json_extract(env, '$.source.ts_ms')::BIGINT END AS commit_ms,
   CASE WHEN json_type(env, '$.after') <> 'NULL' THEN json_extract(env, '$.after') END AS after,
   CASE WHEN json_type(env, '$.before') <> 'NULL' THEN json_extract(env, '$.before') END AS before FROM e),
 evt AS (SELECT *, CASE WHEN op = 'd' THEN before ELSE after END AS img FROM ev WHERE topic IN ('debezium.public.customers', 'debezium.public.products', 'debezium.public.orders')),
 ids AS (SELECT *, CASE topic WHEN 'debezium.public.customers' THEN CASE WHEN json_type(img, '$.customer_id') IN ('UBIGINT', 'BIGINT') THEN json_extract(img, '$.customer_id')::BIGINT END WHEN 'debezium.public.products' THEN CASE WHEN json_type(img, '$.product_id') IN ('UBIGINT', 'BIGINT') THEN json_extract(img, '$.product_id')::BIGINT END ELSE CASE WHEN json_type(img, '$.order_id') IN ('UBIGINT', 'BIGINT') THEN json_extract(img, '$.order_id')::BIGINT END END AS entity_id FROM evt),
 ok AS (SELECT * FROM ids WHERE op IS NOT NULL AND lsn IS NOT NULL AND entity_id IS NOT NULL),
 c AS (SELECT topic, entity_id, count(DISTINCT lsn) AS changes FROM ok GROUP BY ALL),
 r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY changes DESC, entity_id) AS rank FROM c)
SELECT topic, CAST(rank AS INTEGER) AS rank, entity_id, changes FROM r WHERE rank <= 10
