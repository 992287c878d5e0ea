-- Rows of brief interface listings matched by the row pattern, in text order.
WITH c AS (SELECT device, captured_at, replace(max(text), chr(13), '') AS text FROM cli_captures
           WHERE command = 'show ip interface brief' GROUP BY device, captured_at),
m AS (SELECT device, captured_at,
  regexp_extract_all(text, '(?m)^(\S+/\S+)\s+(\S+)\s+(YES|NO)\s+(\S+)\s+(.+?)\s+(up|down)\s*$', 1) AS g1,
  regexp_extract_all(text, '(?m)^(\S+/\S+)\s+(\S+)\s+(YES|NO)\s+(\S+)\s+(.+?)\s+(up|down)\s*$', 2) AS g2,
  regexp_extract_all(text, '(?m)^(\S+/\S+)\s+(\S+)\s+(YES|NO)\s+(\S+)\s+(.+?)\s+(up|down)\s*$', 3) AS g3,
  regexp_extract_all(text, '(?m)^(\S+/\S+)\s+(\S+)\s+(YES|NO)\s+(\S+)\s+(.+?)\s+(up|down)\s*$', 4) AS g4,
  regexp_extract_all(text, '(?m)^(\S+/\S+)\s+(\S+)\s+(YES|NO)\s+(\S+)\s+(.+?)\s+(up|down)\s*$', 5) AS g5,
  regexp_extract_all(text, '(?m)^(\S+/\S+)\s+(\S+)\s+(YES|NO)\s+(\S+)\s+(.+?)\s+(up|down)\s*$', 6) AS g6 FROM c),
e AS (SELECT *, unnest(range(len(g1))) AS i FROM m)
SELECT device, captured_at, CAST(i AS INTEGER) AS match_no, g1[i + 1] AS interface, g2[i + 1] AS ip_address,
  g3[i + 1] AS ok, g4[i + 1] AS method, g5[i + 1] AS status, g6[i + 1] AS protocol
FROM e
