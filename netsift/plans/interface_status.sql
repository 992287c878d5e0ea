-- Slot/port interfaces of brief listings with address and status.
WITH c AS (SELECT device, captured_at, max(text) AS text FROM cli_captures
           WHERE command = 'show ip interface brief' GROUP BY device, captured_at),
l AS (SELECT device, captured_at, unnest(string_split(replace(text, chr(13), ''), chr(10))) AS line,
             unnest(range(len(string_split(replace(text, chr(13), ''), chr(10))))) AS line_no FROM c),
t AS (SELECT *, regexp_extract_all(line, '\S+') AS tok FROM l)
SELECT device, captured_at, CAST(line_no AS INTEGER) AS line_no, tok[1] AS interface, tok[2] AS ip_address,
  CASE WHEN len(tok) >= 5 THEN trim(regexp_extract(line, '^\s*\S+\s+\S+\s+\S+\s+\S+\s+(.*?)\s*\S+\s*$', 1)) END AS status
FROM t WHERE regexp_full_match(tok[1], '[A-Za-z]+[0-9]+(/[0-9]+)+')
