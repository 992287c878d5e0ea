-- Each switch's earliest MAC-table poll, with the tracked IP of each MAC.
WITH c AS (SELECT device, command, captured_at, max(text) AS text FROM cli_captures
           WHERE command IN ('show mac address-table', 'show ip device tracking all')
           GROUP BY device, command, captured_at),
l AS (SELECT device, command, captured_at, unnest(string_split(replace(text, chr(13), ''), chr(10))) AS line,
             unnest(range(len(string_split(replace(text, chr(13), ''), chr(10))))) AS line_no FROM c),
t AS (SELECT device, captured_at, regexp_extract_all(line, '\S+') AS tok FROM l
      WHERE command = 'show mac address-table'),
rows AS (SELECT DISTINCT device, captured_at, tok[1] AS vlan, tok[2] AS mac, tok[3] AS type, tok[4] AS port
         FROM t WHERE len(tok) >= 4 AND contains(tok[2], '.')),
base AS (SELECT device, min(captured_at) AS b FROM c WHERE command = 'show mac address-table' GROUP BY device),
trk AS (SELECT device, captured_at,
   regexp_extract(line, '^(\S+)\s+([0-9]{1,3}(?:\.[0-9]{1,3}){3})\s+([0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4})\s+(\S+)', 3) AS mac,
   arg_max(regexp_extract(line, '^(\S+)\s+([0-9]{1,3}(?:\.[0-9]{1,3}){3})\s+([0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4})\s+(\S+)', 2), line_no) AS ip
   FROM l WHERE command = 'show ip device tracking all'
     AND regexp_matches(line, '^(\S+)\s+([0-9]{1,3}(?:\.[0-9]{1,3}){3})\s+([0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4})\s+(\S+)')
   GROUP BY ALL)
SELECT r.device, r.vlan, r.mac, r.type, r.port, coalesce(trk.ip, 'Not_Found') AS ip,
  r.captured_at AS first_seen, false AS is_new
FROM rows r JOIN base ON r.device = base.device AND r.captured_at = base.b
LEFT JOIN trk ON trk.device = r.device AND trk.captured_at = r.captured_at AND trk.mac = r.mac
