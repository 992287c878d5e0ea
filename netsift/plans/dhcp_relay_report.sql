-- Per relay interface, the option and helper lines its subnet should give it.
WITH ok AS (
  SELECT device, command, captured_at, text FROM cli_captures
  WHERE command IN ('show running-config', 'show ip route connected')
), latest AS (
  SELECT device, command, arg_max(text, (captured_at, text)) AS text FROM ok GROUP BY device, command
), usable AS (
  SELECT * FROM latest WHERE NOT regexp_full_match(text, '\s*') AND NOT contains(text, 'Invalid input')
    AND NOT contains(text, 'No such file') AND NOT contains(text, '%Error opening')
), l AS (SELECT device, command, unnest(string_split(replace(text, chr(13), ''), chr(10))) AS line,
             unnest(range(len(string_split(replace(text, chr(13), ''), chr(10))))) AS line_no FROM usable),
m AS (SELECT *, regexp_matches(line, '^interface (\S+)') AS hdr,
        regexp_matches(line, '^interface (\S+)') OR NOT starts_with(line, ' ') AS boundary
      FROM l WHERE command = 'show running-config'),
o AS (SELECT *, max(CASE WHEN boundary THEN line_no END) OVER (PARTITION BY device ORDER BY line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS open_no FROM m),
ch AS (SELECT o.device, o.open_no AS owner, bool_or(contains(o.line, 'ip helper-address')) AS helper
       FROM o JOIN m b ON b.device = o.device AND b.line_no = o.open_no
       WHERE starts_with(o.line, ' ') AND b.hdr GROUP BY ALL),
h AS (SELECT device, line_no AS owner, regexp_extract(line, '^interface (\S+)', 1) AS interface FROM m WHERE hdr),
blk AS (SELECT h.device, h.interface, arg_max(coalesce(ch.helper, false), h.owner) AS helper
        FROM h LEFT JOIN ch ON ch.device = h.device AND ch.owner = h.owner GROUP BY ALL),
rt AS (SELECT device, regexp_extract(line, '^C[ \t]+(\S+) is directly connected, (\S+)\s*$', 2) AS interface,
         arg_max(regexp_extract(line, '^C[ \t]+(\S+) is directly connected, (\S+)\s*$', 1), line_no) AS subnet
       FROM l WHERE command = 'show ip route connected'
         AND regexp_matches(line, '^C[ \t]+(\S+) is directly connected, (\S+)\s*$') GROUP BY ALL),
relays AS (SELECT rt.device, rt.interface, rt.subnet, true AS helper FROM rt
           JOIN blk ON blk.device = rt.device AND blk.interface = rt.interface WHERE blk.helper)
, nets AS (
  SELECT network, arg_max(options, ref) AS options, arg_max(members, ref) AS members FROM dhcp_networks
  WHERE network_view = 'default' GROUP BY network
), sd AS (
  SELECT s.subnet, 'option' AS kind, CAST(u.i AS INTEGER) AS pos, n.options[u.i].name AS name, n.options[u.i].value AS value
  FROM (SELECT DISTINCT subnet FROM relays) s JOIN nets n ON n.network = s.subnet,
       (SELECT unnest(range(1, 1000)) AS i) u WHERE u.i <= len(n.options)
  UNION ALL
  SELECT s.subnet, 'member', CAST(u.i AS INTEGER), 'ip helper-address', n.members[u.i].ipv4addr
  FROM (SELECT DISTINCT subnet FROM relays) s JOIN nets n ON n.network = s.subnet,
       (SELECT unnest(range(1, 1000)) AS i) u WHERE u.i <= len(n.members)
  UNION ALL
  SELECT s.subnet, k.kind, 0, NULL, 'invalid subnet'
  FROM (SELECT DISTINCT subnet FROM relays) s, (VALUES ('option'), ('member')) k(kind)
  WHERE s.subnet NOT IN (SELECT network FROM nets)
)
SELECT r.device, r.interface, r.subnet,
  CAST(row_number() OVER (PARTITION BY r.device, r.interface ORDER BY CASE WHEN sd.kind = 'option' THEN 0 ELSE 1 END, sd.pos) AS INTEGER) AS line_no,
  CASE WHEN sd.pos = 0 THEN 'invalid subnet'
       WHEN sd.kind = 'option' THEN coalesce(sd.name, '') || ': ' || coalesce(sd.value, '')
       ELSE 'ip helper-address ' || coalesce(sd.value, '') END AS line
FROM relays r JOIN sd ON sd.subnet = r.subnet
