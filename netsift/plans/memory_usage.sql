-- Percent used of the four named pools per memory capture; the last line of a pool wins.
WITH c AS (SELECT device, captured_at, max(text) AS text FROM cli_captures
           WHERE command = 'show memory statistics' GROUP BY device, captured_at),
l AS (SELECT device, captured_at, unnest(string_split(replace(text, chr(13), ''), chr(10))) AS line,
             unnest(range(len(string_split(replace(text, chr(13), ''), chr(10))))) AS line_no FROM c),
p AS (SELECT device, captured_at, line_no, regexp_extract_all(line, '\S+') AS tok,
        CASE WHEN contains(line, 'Processor') THEN 'Processor' WHEN contains(line, 'reserve') THEN 'reserve'
             WHEN contains(line, 'lsmpi') THEN 'lsmpi' WHEN contains(line, 'Critical') THEN 'Critical' END AS pool
      FROM l),
v AS (SELECT device, captured_at, line_no, pool,
        TRY_CAST(CASE WHEN pool = 'reserve' THEN tok[4] ELSE tok[3] END AS BIGINT) AS total,
        TRY_CAST(CASE WHEN pool = 'reserve' THEN tok[5] ELSE tok[4] END AS BIGINT) AS used
      FROM p WHERE pool IS NOT NULL),
b AS (SELECT device, captured_at, pool, arg_max(total, line_no) AS total, arg_max(used, line_no) AS used
      FROM v GROUP BY device, captured_at, pool)
SELECT device, captured_at, pool, total, used,
  CASE WHEN total <> 0 THEN used / total * 100.0 END AS used_pct FROM b
