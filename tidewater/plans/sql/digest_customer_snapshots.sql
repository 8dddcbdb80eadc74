WITH r AS (SELECT DISTINCT snapshot_date, customer_id, md5(concat(length(customer_id::VARCHAR), ':', customer_id,
    coalesce(length(name) || ':' || name, '-'), coalesce(length(email) || ':' || email, '-'),
    coalesce('26:' || strftime(created_at, '%Y-%m-%d %H:%M:%S.%f'), '-'))) AS digest FROM customer_snapshots),
 w AS (SELECT *, unnest([16, 256, 4096, 65536])::BIGINT AS width FROM r)
SELECT snapshot_date, width, (floor(customer_id / width::DOUBLE))::BIGINT * width AS range_start, count(*) AS customers,
  printf('%08x%08x%08x%08x', bit_xor(('0x' || digest[1:8])::BIGINT), bit_xor(('0x' || digest[9:16])::BIGINT),
    bit_xor(('0x' || digest[17:24])::BIGINT), bit_xor(('0x' || digest[25:32])::BIGINT)) AS digest
FROM w GROUP BY ALL
