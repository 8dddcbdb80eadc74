WITH m AS (SELECT topic, "partition", "offset", "timestamp", key, value, try(decode(value)) AS txt FROM change_log),
 j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS v FROM m),
 e AS (SELECT *, CASE WHEN json_type(v, '$.payload') = 'OBJECT' THEN json_extract(v, '$.payload') ELSE v END AS env FROM j),
 ev AS (SELECT *, json_extract_string(env, '$.op') AS op,
   CASE WHEN json_type(env, '$.source.lsn') IN ('UBIGINT', 'BIGINT') THEN json_extract(env, '$.source.lsn')::BIGINT END AS lsn,
   CASE WHEN json_type(env, '$.source.ts_ms') IN ('UBIGINT', 'BIGINT') THEN json_extract(env, '$.source.ts_ms')::BIGINT END AS commit_ms,
   CASE WHEN json_type(env, '$.after') <> 'NULL' THEN json_extract(env, '$.after') END AS after,
   CASE WHEN json_type(env, '$.before') <> 'NULL' THEN json_extract(env, '$.before') END AS before FROM e), evt AS (SELECT *, CASE WHEN json_type(CASE WHEN op = 'd' THEN before ELSE after END, '$.product_id') IN ('UBIGINT', 'BIGINT') THEN json_extract(CASE WHEN op = 'd' THEN before ELSE after END, '$.product_id')::BIGINT END AS entity_id FROM ev WHERE topic = 'debezium.public.products'),
 ok AS (SELECT * FROM evt WHERE op IS NOT NULL AND lsn IS NOT NULL AND entity_id IS NOT NULL),
 latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY lsn DESC, op DESC, after::VARCHAR DESC) AS rn FROM ok) WHERE rn = 1),
 cur AS (SELECT CASE WHEN json_type(after, '$.product_id') IN ('UBIGINT', 'BIGINT') THEN json_extract(after, '$.product_id')::BIGINT END AS product_id, json_extract_string(after, '$.name') AS name, json_extract_string(after, '$.category') AS category, CASE WHEN json_type(after, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(after, '$.price')::DOUBLE END AS price,
  CASE WHEN json_type(after, '$.stock_quantity') IN ('UBIGINT', 'BIGINT') THEN json_extract(after, '$.stock_quantity')::BIGINT END AS stock_quantity FROM latest WHERE op <> 'd'),
 b AS (SELECT coalesce(m.product_id, c.product_id) AS product_id, m.product_id IS NOT NULL AS in_m, c.product_id IS NOT NULL AS in_c,
  list_filter([CASE WHEN m.name IS DISTINCT FROM c.name THEN 'name' END, CASE WHEN m.category IS DISTINCT FROM c.category THEN 'category' END,
   CASE WHEN m.price IS DISTINCT FROM c.price THEN 'price' END, CASE WHEN m.stock_quantity IS DISTINCT FROM c.stock_quantity THEN 'stock_quantity' END], lambda x: x IS NOT NULL) AS diffs,
  m.price AS master_price, c.price AS current_price
  FROM shop_products m FULL OUTER JOIN cur c ON m.product_id = c.product_id)
SELECT product_id, CASE WHEN NOT in_c THEN 'only_master' WHEN NOT in_m THEN 'only_changes' WHEN len(diffs) = 0 THEN 'same' ELSE 'different' END AS status,
  CASE WHEN in_m AND in_c THEN diffs ELSE []::VARCHAR[] END AS diff_columns, master_price, current_price FROM b
