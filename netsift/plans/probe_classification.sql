-- Each distinct probe with status, ok flag and latency.
WITH p AS (SELECT DISTINCT * FROM ping_results),
c AS (
  SELECT *, CASE WHEN contains(stdout, 'Ping request could not find host') THEN 'dns_error'
                 WHEN return_code <> 0 THEN 'unreachable' ELSE 'reachable' END AS status,
    TRY_CAST(nullif(regexp_extract(stdout, '^(?s:.*?)time=([0-9]*\.?[0-9]*)', 1), '') AS DOUBLE) AS lat
  FROM p
)
SELECT probe_id, run_id, target, ts, status, status = 'reachable' AS ok,
  CASE WHEN status = 'reachable' THEN lat END AS latency_ms
FROM c
