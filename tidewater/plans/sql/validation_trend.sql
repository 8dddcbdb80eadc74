WITH results AS (SELECT DISTINCT run_id, rule_id, suite_name, run_at, success FROM validation_results),
 counted AS (SELECT *, max(CASE WHEN success THEN (run_at, run_id) END) OVER (PARTITION BY suite_name, rule_id) AS last FROM results)
SELECT suite_name, rule_id, count(success) AS runs, count(*) FILTER (WHERE success) AS passed,
  CASE WHEN count(success) > 0 THEN count(*) FILTER (WHERE success) / count(success) END AS pass_rate,
  max(run_at) FILTER (WHERE success) AS last_passed_at,
  count(*) FILTER (WHERE NOT success AND (last IS NULL OR (run_at, run_id) > last)) AS failing_runs,
  min(run_at) FILTER (WHERE NOT success AND (last IS NULL OR (run_at, run_id) > last)) AS failing_since
FROM counted GROUP BY suite_name, rule_id
