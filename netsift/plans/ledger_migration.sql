-- Each replacement switch's copy of its predecessor's MAC ledger, from the saved swap lists.
WITH c AS (SELECT device, command, captured_at, max(text) AS text FROM cli_captures
           WHERE command IN ('show mac address-table', 'show ip device tracking all')
           GROUP BY device, command, captured_at),
l AS (SELECT device, command, captured_at, unnest(string_split(replace(text, chr(13), ''), chr(10))) AS line,
             unnest(range(len(string_split(replace(text, chr(13), ''), chr(10))))) AS line_no FROM c),
t AS (SELECT device, captured_at, regexp_extract_all(line, '\S+') AS tok FROM l
      WHERE command = 'show mac address-table'),
mrows AS (SELECT DISTINCT device, captured_at, tok[1] AS vlan, tok[2] AS mac, tok[3] AS type, tok[4] AS port
         FROM t WHERE len(tok) >= 4 AND contains(tok[2], '.')),
firsts AS (SELECT device, mac, min(captured_at) AS fc FROM mrows GROUP BY device, mac),
base AS (SELECT device, min(captured_at) AS b FROM c WHERE command = 'show mac address-table' GROUP BY device),
trk AS (SELECT device, captured_at,
   regexp_extract(line, '^(\S+)\s+([0-9]{1,3}(?:\.[0-9]{1,3}){3})\s+([0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4})\s+(\S+)', 3) AS mac,
   arg_max(regexp_extract(line, '^(\S+)\s+([0-9]{1,3}(?:\.[0-9]{1,3}){3})\s+([0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4})\s+(\S+)', 2), line_no) AS ip
   FROM l WHERE command = 'show ip device tracking all'
     AND regexp_matches(line, '^(\S+)\s+([0-9]{1,3}(?:\.[0-9]{1,3}){3})\s+([0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4})\s+(\S+)')
   GROUP BY ALL),
ledger AS (
SELECT r.device, r.vlan, r.mac, r.type, r.port, coalesce(trk.ip, 'Not_Found') AS ip,
  r.captured_at AS first_seen, false AS is_new
FROM mrows r JOIN base ON r.device = base.device AND r.captured_at = base.b
LEFT JOIN trk ON trk.device = r.device AND trk.captured_at = r.captured_at AND trk.mac = r.mac
UNION ALL
SELECT r.device, r.vlan, r.mac, r.type, r.port, coalesce(trk.ip, 'Not_Found') AS ip,
  r.captured_at AS first_seen, true AS is_new
FROM mrows r JOIN firsts f ON r.device = f.device AND r.mac = f.mac AND r.captured_at = f.fc
JOIN base ON r.device = base.device AND r.captured_at <> base.b
LEFT JOIN trk ON trk.device = r.device AND trk.captured_at = r.captured_at AND trk.mac = r.mac
),
sw AS (
  SELECT path, string_split(replace(text, chr(13), ''), chr(10)) AS lines FROM input_files WHERE kind = 'swaps'
), hdr AS (
  SELECT path, lines, list_transform(string_split(lines[1], ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS h
  FROM sw
), good AS (
  SELECT path, lines, list_position(h, 'from_device') AS fi, list_position(h, 'to_device') AS ti FROM hdr
  WHERE list_position(h, 'from_device') > 0 AND list_position(h, 'to_device') > 0
), rows AS (SELECT path, fi, ti, unnest(lines[2:]) AS row FROM good),
pairs AS (
  SELECT DISTINCT regexp_replace(string_split(row, ',')[fi], '^\s+|\s+$', '', 'g') AS from_device,
    regexp_replace(string_split(row, ',')[ti], '^\s+|\s+$', '', 'g') AS to_device
  FROM rows WHERE regexp_replace(row, '^\s+|\s+$', '', 'g') <> ''
)
SELECT p.from_device, p.to_device AS device, l.vlan, l.mac, l.type, l.port, l.ip, l.first_seen, l.is_new
FROM pairs p JOIN ledger l ON l.device = p.from_device
