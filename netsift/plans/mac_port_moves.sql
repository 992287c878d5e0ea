-- MACs whose VLAN or port changed between consecutive polls listing them once.
WITH c AS (SELECT device, captured_at, max(text) AS text FROM cli_captures
           WHERE command = 'show mac address-table' GROUP BY device, captured_at),
l AS (SELECT device, captured_at, unnest(string_split(replace(text, chr(13), ''), chr(10))) AS line FROM c),
t AS (SELECT device, captured_at, regexp_extract_all(line, '\S+') AS tok FROM l),
r AS (SELECT DISTINCT device, captured_at, tok[1] AS vlan, tok[2] AS mac, tok[3] AS type, tok[4] AS port
      FROM t WHERE len(tok) >= 4 AND contains(tok[2], '.')),
g AS (SELECT device, mac, captured_at, count(*) AS n, any_value(vlan) AS vlan, any_value(port) AS port
      FROM r GROUP BY ALL),
p AS (SELECT *, lag(n) OVER w AS pn, lag(vlan) OVER w AS old_vlan, lag(port) OVER w AS old_port
      FROM g WINDOW w AS (PARTITION BY device, mac ORDER BY captured_at))
SELECT device, mac, captured_at AS moved_at, old_vlan, old_port, vlan AS new_vlan, port AS new_port
FROM p WHERE n = 1 AND pn = 1 AND (vlan IS DISTINCT FROM old_vlan OR port IS DISTINCT FROM old_port)
