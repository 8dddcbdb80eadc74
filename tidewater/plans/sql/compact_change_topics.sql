SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM change_log
QUALIFY row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) = 1
