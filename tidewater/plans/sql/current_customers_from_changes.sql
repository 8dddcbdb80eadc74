WITH m AS (SELECT topic, "partition", "offset", "timestamp", key, value, try(decode(value)) AS txt FROM change_log),
 j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS v FROM m),
 e AS (SELECT *, CASE WHEN json_type(v, '$.payload') = 'OBJECT' THEN json_extract(v, '$.payload') ELSE v END AS env FROM j),
 ev AS (SELECT *, json_extract_string(env, '$.op') AS op,
   CASE WHEN json_type(env, '$.source.lsn') IN ('UBIGINT', 'BIGINT') THEN json_extract(env, '$.source.lsn')::BIGINT END AS lsn,
   CASE WHEN json_type(env, '$.source.ts_ms') IN ('UBIGINT', 'BIGINT') THEN json_extract(env, '$.source.ts_ms')::BIGINT END AS commit_ms,
   CASE WHEN json_type(env, '$.after') <> 'NULL' THEN json_extract(env, '$.after') END AS after,
   CASE WHEN json_type(env, '$.before') <> 'NULL' THEN json_extract(env, '$.before') END AS before FROM e), evt AS (SELECT *, CASE WHEN json_type(CASE WHEN op = 'd' THEN before ELSE after END, '$.customer_id') IN ('UBIGINT', 'BIGINT') THEN json_extract(CASE WHEN op = 'd' THEN before ELSE after END, '$.customer_id')::BIGINT END AS entity_id FROM ev WHERE topic = 'debezium.public.customers'),
 ok AS (SELECT * FROM evt WHERE op IS NOT NULL AND lsn IS NOT NULL AND entity_id IS NOT NULL),
 latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY lsn DESC, op DESC, after::VARCHAR DESC) AS rn FROM ok) WHERE rn = 1)
SELECT CASE WHEN json_type(after, '$.customer_id') IN ('UBIGINT', 'BIGINT') THEN json_extract(after, '$.customer_id')::BIGINT END AS customer_id, json_extract_string(after, '$.name') AS name, json_extract_string(after, '$.email') AS email,
  CASE WHEN regexp_full_match(json_extract_string(after, '$.created_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(json_extract_string(after, '$.created_at') AS TIMESTAMP) END AS created_at, lsn AS last_lsn
FROM latest WHERE op <> 'd'
