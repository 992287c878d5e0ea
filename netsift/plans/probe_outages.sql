-- Maximal runs of consecutive failed probes per run and target, ordered by
-- (ts, probe_id), with the first ok probe after each (null if none).
WITH p AS (SELECT DISTINCT * FROM ping_results),
c AS (
  SELECT *, CASE WHEN contains(stdout, 'Ping request could not find host') THEN 'dns_error'
                 WHEN return_code <> 0 THEN 'unreachable' ELSE 'reachable' END AS status
  FROM p
), o AS (
  SELECT probe_id, run_id, target, ts, status, status = 'reachable' AS ok,
    sum(CASE WHEN status = 'reachable' THEN 1 ELSE 0 END) OVER (
      PARTITION BY run_id, target ORDER BY ts, probe_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k
  FROM c
), f AS (
  SELECT run_id, target, k, arg_min(probe_id, (ts, probe_id)) AS first_probe_id, min(ts) AS start_ts,
         max(ts) AS end_ts, count(*) AS failed, count(*) FILTER (WHERE status = 'dns_error') AS dns_errors
  FROM o WHERE NOT ok GROUP BY ALL
), r AS (SELECT run_id, target, k, ts AS recovered_at FROM o WHERE ok)
SELECT f.run_id, f.target, f.first_probe_id, f.start_ts, f.end_ts, f.failed, f.dns_errors, r.recovered_at,
       (epoch_us(r.recovered_at) - epoch_us(f.start_ts)) / 1000000.0 AS down_s
FROM f LEFT JOIN r ON r.run_id = f.run_id AND r.target = f.target AND r.k = f.k + 1
