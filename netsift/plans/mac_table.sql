-- Entry lines of every MAC address table capture.
WITH c AS (SELECT device, captured_at, max(text) AS text FROM cli_captures
           WHERE command = 'show mac address-table' GROUP BY device, captured_at),
l AS (SELECT device, captured_at, unnest(string_split(replace(text, chr(13), ''), chr(10))) AS line,
             unnest(range(len(string_split(replace(text, chr(13), ''), chr(10))))) AS line_no FROM c),
t AS (SELECT device, captured_at, line_no, regexp_extract_all(line, '\S+') AS tok FROM l)
SELECT device, captured_at, CAST(line_no AS INTEGER) AS line_no, tok[1] AS vlan, tok[2] AS mac,
  tok[3] AS type, tok[4] AS port
FROM t WHERE len(tok) >= 4 AND contains(tok[2], '.')
