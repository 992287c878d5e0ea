-- Running-config lines added and removed between consecutive usable captures
-- of each device, as multisets of non-blank lines.
WITH c AS (SELECT device, captured_at, max(text) AS text FROM cli_captures
           WHERE command = 'show running-config' GROUP BY ALL),
u AS (SELECT * FROM c WHERE NOT regexp_full_match(text, '\s*') AND NOT contains(text, 'Invalid input')
        AND NOT contains(text, 'No such file') AND NOT contains(text, '%Error opening')),
p AS (SELECT device, captured_at, lag(captured_at) OVER (PARTITION BY device ORDER BY captured_at) AS previous_at FROM u),
l AS (SELECT device, captured_at, unnest(string_split(replace(text, chr(13), ''), chr(10))) AS line FROM u),
n AS (SELECT device, captured_at, line, count(*) AS n FROM l WHERE NOT regexp_full_match(line, '\s*') GROUP BY ALL),
cur AS (SELECT p.device, p.captured_at, p.previous_at, n.line, n.n FROM p
        JOIN n ON n.device = p.device AND n.captured_at = p.captured_at WHERE p.previous_at IS NOT NULL),
old AS (SELECT p.device, p.captured_at, p.previous_at, n.line, n.n FROM p
        JOIN n ON n.device = p.device AND n.captured_at = p.previous_at),
d AS (SELECT coalesce(cur.device, old.device) AS device, coalesce(cur.captured_at, old.captured_at) AS captured_at,
             coalesce(cur.previous_at, old.previous_at) AS previous_at, coalesce(cur.line, old.line) AS line,
             coalesce(cur.n, 0) - coalesce(old.n, 0) AS delta
      FROM cur FULL JOIN old ON cur.device = old.device AND cur.captured_at = old.captured_at AND cur.line = old.line)
SELECT device, captured_at, previous_at, line, CASE WHEN delta > 0 THEN 'added' ELSE 'removed' END AS change,
       abs(delta) AS lines
FROM d WHERE delta <> 0
