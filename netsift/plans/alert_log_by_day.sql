-- The alert log per UTC day, lines numbered by time then probe_id.
WITH p AS (SELECT DISTINCT * FROM ping_results),
c AS (
  SELECT *, CASE WHEN contains(stdout, 'Ping request could not find host') THEN 'dns_error'
                 WHEN return_code <> 0 THEN 'unreachable' ELSE 'reachable' END AS status,
    TRY_CAST(nullif(regexp_extract(stdout, '^(?s:.*?)time=([0-9]*\.?[0-9]*)', 1), '') AS DOUBLE) AS lat
  FROM p
), e AS (
  SELECT probe_id, ts, CAST(timezone('UTC', ts) AS DATE) AS day,
    CASE WHEN status <> 'reachable' THEN 'ICMP FAILED' WHEN lat > 100 THEN 'HIGH LATENCY' END AS event
  FROM c
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY ts, probe_id) AS pos, probe_id, event
FROM e WHERE event IS NOT NULL
