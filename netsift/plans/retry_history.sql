-- Attempts per run and target up to the first success, at most four.
WITH p AS (SELECT DISTINCT * FROM ping_results),
c AS (
  SELECT *, CASE WHEN contains(stdout, 'Ping request could not find host') THEN 'dns_error'
                 WHEN return_code <> 0 THEN 'unreachable' ELSE 'reachable' END AS status
  FROM p
), n AS (
  SELECT run_id, target, probe_id, status, status = 'reachable' AS ok,
    row_number() OVER (PARTITION BY run_id, target ORDER BY ts, probe_id) AS attempt
  FROM c
), g AS (
  SELECT *, coalesce(max(ok::INT) OVER (PARTITION BY run_id, target ORDER BY attempt
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior_ok
  FROM n WHERE attempt <= 4
)
SELECT run_id, target, CAST(attempt AS INTEGER) AS attempt, probe_id, status, ok AS succeeded
FROM g WHERE prior_ok = 0
