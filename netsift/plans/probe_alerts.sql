-- Failed and slow probes (above 100 ms) with their log line.
WITH p AS (SELECT DISTINCT * FROM ping_results),
c AS (
  SELECT *, CASE WHEN contains(stdout, 'Ping request could not find host') THEN 'dns_error'
                 WHEN return_code <> 0 THEN 'unreachable' ELSE 'reachable' END AS status,
    TRY_CAST(nullif(regexp_extract(stdout, '^(?s:.*?)time=([0-9]*\.?[0-9]*)', 1), '') AS DOUBLE) AS lat
  FROM p
), e AS (
  SELECT probe_id, run_id, target, ts,
    CASE WHEN status <> 'reachable' THEN 'ICMP FAILED' WHEN lat > 100 THEN 'HIGH LATENCY' END AS event
  FROM c
)
SELECT probe_id, run_id, target, ts, event,
  strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S.%f') || ' - ' || target || ' - ' || event AS line
FROM e WHERE event IS NOT NULL
