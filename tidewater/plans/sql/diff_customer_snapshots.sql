WITH s AS (SELECT DISTINCT snapshot_date, customer_id, name, email, created_at FROM customer_snapshots),
 d AS (SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS nxt, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prv FROM (SELECT DISTINCT snapshot_date FROM s)),
 o AS (SELECT d.nxt AS snapshot_date, s.customer_id, s.name, s.email, s.created_at FROM s JOIN d USING (snapshot_date) WHERE d.nxt IS NOT NULL),
 n AS (SELECT s.* FROM s JOIN d USING (snapshot_date) WHERE d.prv IS NOT NULL),
 p AS (SELECT coalesce(n.snapshot_date, o.snapshot_date) AS snapshot_date, coalesce(n.customer_id, o.customer_id) AS customer_id,
   CASE WHEN o.customer_id IS NULL THEN 'c' WHEN n.customer_id IS NULL THEN 'd'
        WHEN o.name IS DISTINCT FROM n.name OR o.email IS DISTINCT FROM n.email OR o.created_at IS DISTINCT FROM n.created_at THEN 'u' END AS op,
   o.name AS before_name, o.email AS before_email, o.created_at AS before_created_at, n.name AS after_name, n.email AS after_email, n.created_at AS after_created_at
   FROM o FULL OUTER JOIN n ON o.snapshot_date = n.snapshot_date AND o.customer_id = n.customer_id)
SELECT * FROM p WHERE op IS NOT NULL
