WITH m AS (SELECT topic, "partition", "offset", "timestamp", key, value, try(decode(value)) AS txt FROM change_log),
 j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS v FROM m),
 e AS (SELECT *, CASE WHEN json_type(v, '$.payload') = 'OBJECT' THEN json_extract(v, '$.payload') ELSE v END AS env FROM j),
 ev AS (SELECT *, json_extract_string(env, '$.op') AS op,
   CASE WHEN json_type(env, '$.source.lsn') IN ('UBIGINT', 'BIGINT') THEN json_extract(env, '$.source.lsn')::BIGINT END AS lsn,
   CASE WHEN json_type(env, '$.source.ts_ms') IN ('UBIGINT', 'BIGINT') THEN json_extract(env, '$.source.ts_ms')::BIGINT END AS commit_ms,
   CASE WHEN json_type(env, '$.after') <> 'NULL' THEN json_extract(env, '$.after') END AS after,
   CASE WHEN json_type(env, '$.before') <> 'NULL' THEN json_extract(env, '$.before') END AS before FROM e), evt AS (SELECT *, CASE WHEN json_type(CASE WHEN op = 'd' THEN before ELSE after END, '$.product_id') IN ('UBIGINT', 'BIGINT') THEN json_extract(CASE WHEN op = 'd' THEN before ELSE after END, '$.product_id')::BIGINT END AS entity_id FROM ev WHERE topic = 'debezium.public.products'),
 ok AS (SELECT * FROM evt WHERE op IS NOT NULL AND lsn IS NOT NULL AND entity_id IS NOT NULL),
 d AS (SELECT entity_id, lsn, min(op) AS op, min(after::VARCHAR)::JSON AS after, min(commit_ms) AS commit_ms FROM ok GROUP BY entity_id, lsn),
 s AS (SELECT entity_id, lsn, commit_ms, op <> 'd' AND coalesce(CASE WHEN json_type(after, '$.stock_quantity') IN ('UBIGINT', 'BIGINT') THEN json_extract(after, '$.stock_quantity')::BIGINT END <= 0, false) AS empty
   FROM d WHERE commit_ms IS NOT NULL),
 l AS (SELECT *, lag(empty, 1, false) OVER (PARTITION BY entity_id ORDER BY lsn) AS was_empty,
   min(CASE WHEN NOT empty THEN lsn END) OVER (PARTITION BY entity_id ORDER BY lsn ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS back_lsn FROM s),
 c AS (SELECT l.*, b.commit_ms AS back_ms FROM l LEFT JOIN s b ON b.entity_id = l.entity_id AND b.lsn = l.back_lsn WHERE l.empty AND NOT l.was_empty)
SELECT entity_id AS product_id, lsn, make_timestamp(commit_ms * 1000) AS out_since, make_timestamp((commit_ms + 3600000) * 1000) AS alert_at, make_timestamp(back_ms * 1000) AS back_at
FROM c WHERE coalesce(back_ms, (SELECT max(commit_ms) FROM s)) - commit_ms >= 3600000
