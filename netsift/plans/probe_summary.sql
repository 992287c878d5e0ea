-- Loss and latency statistics per run and target, threshold 100 ms.
WITH p AS (SELECT DISTINCT * FROM ping_results),
c AS (
  SELECT *, CASE WHEN contains(stdout, 'Ping request could not find host') THEN 'dns_error'
                 WHEN return_code <> 0 THEN 'unreachable' ELSE 'reachable' END AS status,
    TRY_CAST(nullif(regexp_extract(stdout, '^(?s:.*?)time=([0-9]*\.?[0-9]*)', 1), '') AS DOUBLE) AS lat
  FROM p
), k AS (SELECT run_id, target, status = 'reachable' AS ok,
                CASE WHEN status = 'reachable' THEN lat END AS l FROM c)
SELECT run_id, target, count(*) AS sent, count(*) FILTER (WHERE ok) AS ok_count,
  count(*) FILTER (WHERE NOT ok) AS failed,
  100.0 * count(*) FILTER (WHERE NOT ok) / count(*) AS loss_pct,
  coalesce(avg(l), 0) AS avg_ms, coalesce(min(l), 0) AS min_ms, coalesce(max(l), 0) AS max_ms,
  count(*) FILTER (WHERE l > 100) AS high_count,
  coalesce(avg(l) FILTER (WHERE l > 100), 0) AS high_avg_ms,
  coalesce(max(l) FILTER (WHERE l > 100), 0) AS high_max_ms
FROM k GROUP BY run_id, target
