SELECT topic, count(*) AS messages, count(DISTINCT "partition") AS partitions, min("offset") AS first_offset, max("offset") AS last_offset
FROM change_log WHERE regexp_full_match(topic, 'debezium.public.*') GROUP BY topic
