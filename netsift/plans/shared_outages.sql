-- Periods in which at least two targets of a run were down at every instant.
WITH p AS (
  SELECT DISTINCT run_id, target, ts, probe_id, return_code = 0 AS ok FROM ping_results
  WHERE NOT contains(stdout, 'Ping request could not find host')
), o AS (
  SELECT *, count(*) FILTER (WHERE ok) OVER (PARTITION BY run_id, target ORDER BY ts, probe_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - ok::INT AS k FROM p
), down AS (
  SELECT run_id, target, min(ts) FILTER (WHERE NOT ok) AS s, max(ts) AS e FROM o GROUP BY run_id, target, k
  HAVING min(ts) FILTER (WHERE NOT ok) < max(ts)
), turns AS (
  SELECT run_id, t, sum(c) AS c FROM (SELECT run_id, s AS t, 1 AS c FROM down UNION ALL SELECT run_id, e, -1 FROM down) GROUP BY ALL
), levels AS (
  SELECT run_id, t, sum(c) OVER w AS level, lead(t) OVER w AS until FROM turns WINDOW w AS (PARTITION BY run_id ORDER BY t)
), marked AS (
  SELECT *, coalesce(lag(until) OVER (PARTITION BY run_id ORDER BY t) = t, false) AS joined FROM levels WHERE level >= 2
), periods AS (
  SELECT run_id, min(t) AS started_at, max(until) AS ended_at, max(level)::BIGINT AS peak FROM (
    SELECT *, count(*) FILTER (WHERE NOT joined) OVER (PARTITION BY run_id ORDER BY t) AS n FROM marked) GROUP BY run_id, n
)
SELECT q.run_id, started_at, ended_at, peak, list_sort(list_distinct(list(target))) AS targets
FROM periods q JOIN down d ON d.run_id = q.run_id AND d.s < ended_at AND d.e > started_at GROUP BY ALL
