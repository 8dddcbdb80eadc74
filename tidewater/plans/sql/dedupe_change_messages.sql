WITH g AS (SELECT topic, key, value, count(*) AS copies, min("partition") AS p FROM change_log GROUP BY topic, key, value HAVING count(*) > 1)
SELECT g.topic, g.p AS "partition", min(c."offset") AS "offset", any_value(g.copies) AS copies, max(c."offset") AS last_offset
FROM g JOIN change_log c ON c.topic = g.topic AND c.key = g.key AND c.value IS NOT DISTINCT FROM g.value AND c."partition" = g.p
GROUP BY g.topic, g.key, g.value, g.p
