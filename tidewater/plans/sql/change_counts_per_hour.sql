WITH m AS (SELECT topic, "partition", "offset", "timestamp", key, value, try(decode(value)) AS txt FROM change_log),
 j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS v FROM m),
 e AS (SELECT *, CASE WHEN json_type(v, '$.payload') = 'OBJECT' THEN json_extract(v, '$.payload') ELSE v END AS env FROM j),
 ev AS (SELECT *, json_extract_string(env, '$.op') AS op,
   CASE WHEN json_type(env, '$.source.lsn') IN ('UBIGINT', 'BIGINT') THEN json_extract(env, '$.source.lsn')::BIGINT END AS lsn,
   CASE WHEN json_type(env, '$.source.ts_ms') IN ('UBIGINT', 'BIGINT') THEN json_extract(env, '$.source.ts_ms')::BIGINT END AS commit_ms,
   CASE WHEN json_type(env, '$.after') <> 'NULL' THEN json_extract(env, '$.after') END AS after,
   CASE WHEN json_type(v, '$.payload.after') <> 'NULL' THEN json_extract(v, '$.payload.after') END AS payload_after,
   CASE WHEN json_type(env, '$.before') <> 'NULL' THEN json_extract(env, '$.before') END AS before FROM e),
 env_msgs AS (SELECT topic, op, lsn, make_timestamp(commit_ms * 1000) AS ct FROM ev WHERE regexp_full_match(topic, 'debezium.public.*') AND op IS NOT NULL AND commit_ms IS NOT NULL)
SELECT topic, op, time_bucket(INTERVAL 1 HOUR, ct) AS window_start, count(*) AS messages, count(DISTINCT lsn) AS distinct_changes
FROM env_msgs GROUP BY ALL
