-- Load, failure rate and response times of each authentication server per UTC hour.
WITH e AS (SELECT DISTINCT event_id, ise_node, "timestamp", response_time FROM auth_log),
r AS (SELECT DISTINCT event_id, passed FROM auth_results)
SELECT ise_node, date_trunc('hour', "timestamp") AS hour, count(*) AS events, count(*) FILTER (WHERE NOT passed) AS failed,
       100.0 * count(*) FILTER (WHERE NOT passed) / nullif(count(passed), 0) AS failed_pct,
       quantile_disc(response_time, 0.5) FILTER (WHERE NOT isnan(response_time)) AS median_response,
       quantile_disc(response_time, 0.95) FILTER (WHERE NOT isnan(response_time)) AS p95_response
FROM e LEFT JOIN r USING (event_id) GROUP BY ALL
