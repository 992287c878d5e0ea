-- Per switch, VLAN and UTC day: distinct canonical MACs, the most in one poll,
-- and the switch's polls with MAC-table entries that day (VLAN 'All' left out).
WITH c AS (SELECT device, captured_at, max(text) AS text FROM cli_captures
           WHERE command = 'show mac address-table' GROUP BY ALL),
l AS (SELECT device, captured_at, unnest(string_split(replace(text, chr(13), ''), chr(10))) AS line FROM c),
t AS (SELECT device, captured_at, regexp_extract_all(line, '\S+') AS tok FROM l),
r AS (SELECT device, captured_at, tok[1] AS vlan, tok[2] AS raw FROM t
      WHERE len(tok) >= 4 AND contains(tok[2], '.') AND tok[1] <> 'All'),
norm AS (SELECT *, replace(replace(replace(upper(raw), '.', ''), '-', ''), ':', '') AS b FROM r),
rows AS (SELECT DISTINCT device, vlan, CAST(captured_at AS DATE) AS day, captured_at,
                regexp_replace(substr(b, 1, 10), '(..)', '\1:', 'g') || substr(b, 11) AS canon FROM norm),
per_poll AS (SELECT device, vlan, day, captured_at, count(*) AS n FROM rows GROUP BY ALL),
polls AS (SELECT device, day, count(DISTINCT captured_at) AS polls FROM rows GROUP BY ALL)
SELECT s.device, s.vlan, s.day, s.macs, p.peak, d.polls
FROM (SELECT device, vlan, day, count(DISTINCT canon) AS macs FROM rows GROUP BY ALL) s
JOIN (SELECT device, vlan, day, max(n) AS peak FROM per_poll GROUP BY ALL) p USING (device, vlan, day)
JOIN polls d USING (device, day)
