-- Seconds since each node's last status change as readable text.
WITH n AS (SELECT id, runtime_status.change_delta AS s FROM console_nodes),
u AS (SELECT id, s, s // 86400 AS d, (s % 86400) // 3600 AS h, (s % 3600) // 60 AS m, s % 60 AS x FROM n),
t AS (SELECT *,
  d || ' day' || CASE WHEN d = 1 THEN '' ELSE 's' END AS dt,
  h || ' hour' || CASE WHEN h = 1 THEN '' ELSE 's' END AS ht,
  m || ' minute' || CASE WHEN m = 1 THEN '' ELSE 's' END AS mt,
  x || ' second' || CASE WHEN x = 1 THEN '' ELSE 's' END AS xt FROM u)
SELECT id, s AS change_delta,
  CASE WHEN s IS NULL THEN NULL
       WHEN d > 0 THEN dt || ', ' || ht || ', ' || mt || ' and ' || xt
       WHEN h > 0 THEN ht || ', ' || mt || ' and ' || xt
       WHEN m > 0 THEN mt || ' and ' || xt
       ELSE xt END AS last_status_change
FROM t
