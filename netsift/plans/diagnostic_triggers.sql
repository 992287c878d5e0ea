-- Alerts at least 10 s after the last alert that fired for the run and target.
WITH RECURSIVE p AS (SELECT DISTINCT * FROM ping_results),
c AS (
  SELECT *, CASE WHEN contains(stdout, 'Ping request could not find host') THEN 'dns_error'
                 WHEN return_code <> 0 THEN 'unreachable' ELSE 'reachable' END AS status,
    TRY_CAST(nullif(regexp_extract(stdout, '^(?s:.*?)time=([0-9]*\.?[0-9]*)', 1), '') AS DOUBLE) AS lat
  FROM p
), a AS (
  SELECT probe_id, run_id, target, ts,
    CASE WHEN status <> 'reachable' THEN 'ICMP FAILED' WHEN lat > 100 THEN 'HIGH LATENCY' END AS reason,
    row_number() OVER (PARTITION BY run_id, target ORDER BY ts, probe_id) AS n
  FROM c WHERE status <> 'reachable' OR lat > 100
), walk AS (
  SELECT run_id, target, n, ts AS fired_ts, true AS fired FROM a WHERE n = 1
  UNION ALL
  SELECT a.run_id, a.target, a.n,
    CASE WHEN epoch_us(a.ts) - epoch_us(w.fired_ts) >= 10000000 THEN a.ts ELSE w.fired_ts END,
    epoch_us(a.ts) - epoch_us(w.fired_ts) >= 10000000
  FROM walk w JOIN a ON a.run_id = w.run_id AND a.target = w.target AND a.n = w.n + 1
)
SELECT a.probe_id, a.run_id, a.target, a.ts, a.reason
FROM walk JOIN a USING (run_id, target, n) WHERE walk.fired
