WITH m AS (SELECT topic, "partition", "offset", "timestamp", key, value, try(decode(value)) AS txt FROM change_log),
 j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS v FROM m),
 e AS (SELECT *, CASE WHEN json_type(v, '$.payload') = 'OBJECT' THEN json_extract(v, '$.payload') ELSE v END AS env FROM j),
 ev AS (SELECT *, json_extract_string(env, '$.op') AS op,
   CASE WHEN json_type(env, '$.source.lsn') IN ('UBIGINT', 'BIGINT') THEN json_extract(env, '$.source.lsn')::BIGINT END AS lsn,
   CASE WHEN json_type(env, '$.source.ts_ms') IN ('UBIGINT', 'BIGINT') THEN json_extract(env, '$.source.ts_ms')::BIGINT END AS commit_ms,
   CASE WHEN json_type(env, '$.after') <> 'NULL' THEN json_extract(env, '$.after') END AS after,
   CASE WHEN json_type(v, '$.payload.after') <> 'NULL' THEN json_extract(v, '$.payload.after') END AS payload_after,
   CASE WHEN json_type(env, '$.before') <> 'NULL' THEN json_extract(env, '$.before') END AS before FROM e)
SELECT "partition", "offset", CASE WHEN json_type(after, '$.order_id') IN ('UBIGINT', 'BIGINT') THEN json_extract(after, '$.order_id')::BIGINT END AS order_id, CASE WHEN json_type(after, '$.customer_id') IN ('UBIGINT', 'BIGINT') THEN json_extract(after, '$.customer_id')::BIGINT END AS customer_id, CASE WHEN json_type(after, '$.product_id') IN ('UBIGINT', 'BIGINT') THEN json_extract(after, '$.product_id')::BIGINT END AS product_id, CASE WHEN json_type(after, '$.quantity') IN ('UBIGINT', 'BIGINT') THEN json_extract(after, '$.quantity')::BIGINT END AS quantity, CASE WHEN json_type(after, '$.total_price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(after, '$.total_price')::DOUBLE END AS total_price, CASE WHEN regexp_full_match(json_extract_string(after, '$.order_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(json_extract_string(after, '$.order_date') AS TIMESTAMP) END AS order_date FROM ev WHERE topic = 'debezium.public.orders' AND after IS NOT NULL
