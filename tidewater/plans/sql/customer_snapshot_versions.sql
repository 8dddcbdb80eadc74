WITH s AS (SELECT DISTINCT snapshot_date, customer_id, name, email, created_at FROM customer_snapshots),
 d AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS i FROM (SELECT DISTINCT snapshot_date FROM s)),
 x AS (SELECT s.*, d.i FROM s JOIN d USING (snapshot_date)),
 f AS (SELECT *, CASE WHEN lag(i) OVER w IS NULL OR lag(i) OVER w <> i - 1 OR lag(name) OVER w IS DISTINCT FROM name
   OR lag(email) OVER w IS DISTINCT FROM email OR lag(created_at) OVER w IS DISTINCT FROM created_at THEN 1 ELSE 0 END AS st
   FROM x WINDOW w AS (PARTITION BY customer_id ORDER BY i)),
 r AS (SELECT *, sum(st) OVER (PARTITION BY customer_id ORDER BY i ROWS UNBOUNDED PRECEDING) AS run FROM f),
 v AS (SELECT customer_id, run, min(snapshot_date) AS valid_from, max(i) AS last_i, any_value(name) AS name, any_value(email) AS email, any_value(created_at) AS created_at FROM r GROUP BY customer_id, run)
SELECT v.customer_id, v.valid_from, d.snapshot_date AS valid_to, v.name, v.email, v.created_at FROM v LEFT JOIN d ON d.i = v.last_i + 1
