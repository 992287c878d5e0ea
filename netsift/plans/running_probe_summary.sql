-- Cumulative statistics at every 100th probe of each run and target.
WITH p AS (SELECT DISTINCT * FROM ping_results),
c AS (
  SELECT *, CASE WHEN contains(stdout, 'Ping request could not find host') THEN 'dns_error'
                 WHEN return_code <> 0 THEN 'unreachable' ELSE 'reachable' END AS status,
    TRY_CAST(nullif(regexp_extract(stdout, '^(?s:.*?)time=([0-9]*\.?[0-9]*)', 1), '') AS DOUBLE) AS lat
  FROM p
), k AS (SELECT run_id, target, ts, probe_id, status = 'reachable' AS ok,
                CASE WHEN status = 'reachable' THEN lat END AS l FROM c),
r AS (
  SELECT run_id, target,
    row_number() OVER w AS n,
    sum(ok::BIGINT) OVER w AS ok_count,
    avg(l) OVER w AS a, min(l) OVER w AS mn, max(l) OVER w AS mx,
    count(CASE WHEN l > 100 THEN l END) OVER w AS high_count,
    avg(CASE WHEN l > 100 THEN l END) OVER w AS ha, max(CASE WHEN l > 100 THEN l END) OVER w AS hm
  FROM k
  WINDOW w AS (PARTITION BY run_id, target ORDER BY ts, probe_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT run_id, target, n, ok_count, n - ok_count AS failed, 100.0 * (n - ok_count) / n AS loss_pct,
  coalesce(a, 0) AS avg_ms, coalesce(mn, 0) AS min_ms, coalesce(mx, 0) AS max_ms, high_count,
  coalesce(ha, 0) AS high_avg_ms, coalesce(hm, 0) AS high_max_ms
FROM r WHERE n % 100 = 0
