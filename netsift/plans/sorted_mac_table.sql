-- Each device's latest MAC table ordered by numeric VLAN, as fixed-width lines.
WITH c AS (SELECT device, captured_at, max(text) AS text FROM cli_captures
           WHERE command = 'show mac address-table' GROUP BY device, captured_at),
latest AS (SELECT device, arg_max(text, captured_at) AS text FROM c GROUP BY device),
l AS (SELECT device, unnest(string_split(replace(text, chr(13), ''), chr(10))) AS line FROM latest),
t AS (SELECT device, regexp_extract_all(line, '\S+') AS tok FROM l),
r AS (SELECT device, TRY_CAST(tok[1] AS INTEGER) AS vlan, tok[2] AS mac, tok[3] AS type, tok[4] AS port
      FROM t WHERE len(tok) >= 4 AND contains(tok[2], '.') AND regexp_full_match(tok[1], '[0-9]+'))
SELECT device, CAST(row_number() OVER (PARTITION BY device ORDER BY vlan, mac, type, port) AS INTEGER) AS pos,
  vlan, mac, port, printf('%-10d%-20s%s', vlan, mac, port) AS line
FROM r WHERE vlan IS NOT NULL
