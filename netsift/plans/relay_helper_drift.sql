-- Helper addresses of relay interfaces that differ from the member servers of
-- their subnet (default view, greatest ref per network): 'extra' when
-- configured only, 'missing' when a member only.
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
kids AS (SELECT o.device, o.open_no AS owner, o.line FROM o JOIN m b ON b.device = o.device AND b.line_no = o.open_no
         WHERE starts_with(o.line, ' ') AND b.hdr),
h AS (SELECT device, line_no AS owner, regexp_extract(line, '^interface (\S+)', 1) AS interface FROM m WHERE hdr),
last_block AS (SELECT device, interface, max(owner) AS owner FROM h GROUP BY ALL),
blk AS (SELECT lb.device, lb.interface,
               coalesce(bool_or(contains(k.line, 'ip helper-address')), false) AS helper
        FROM last_block lb LEFT JOIN kids k ON k.device = lb.device AND k.owner = lb.owner GROUP BY ALL),
rt AS (SELECT device, regexp_extract(line, '^C[ \t]+(\S+) is directly connected, (\S+)\s*$', 2) AS interface,
         arg_max(regexp_extract(line, '^C[ \t]+(\S+) is directly connected, (\S+)\s*$', 1), line_no) AS subnet
       FROM l WHERE command = 'show ip route connected'
         AND regexp_matches(line, '^C[ \t]+(\S+) is directly connected, (\S+)\s*$') GROUP BY ALL),
nets AS (SELECT network AS subnet, arg_max(members, (ref, options, members)) AS members
         FROM dhcp_networks WHERE network_view = 'default' GROUP BY network),
relays AS (SELECT rt.device, rt.interface, rt.subnet FROM rt
           JOIN blk ON blk.device = rt.device AND blk.interface = rt.interface
           WHERE blk.helper AND rt.subnet IN (SELECT subnet FROM nets)),
configured AS (
  SELECT DISTINCT r.device, r.interface, r.subnet,
    regexp_extract_all(k.line, '\S+')[-1] AS helper
  FROM relays r JOIN last_block lb ON lb.device = r.device AND lb.interface = r.interface
  JOIN kids k ON k.device = lb.device AND k.owner = lb.owner
  WHERE regexp_matches(k.line, '^\s*ip helper-address\s+(\S.*)$')
), expected AS (
  SELECT DISTINCT r.device, r.interface, r.subnet, u.m.ipv4addr AS helper
  FROM relays r JOIN (SELECT subnet, unnest(members) AS m FROM nets) u ON u.subnet = r.subnet
  WHERE u.m.ipv4addr IS NOT NULL
)
SELECT coalesce(e.device, c.device) AS device, coalesce(e.interface, c.interface) AS interface,
       coalesce(e.subnet, c.subnet) AS subnet, coalesce(e.helper, c.helper) AS helper,
       CASE WHEN c.helper IS NULL THEN 'missing' ELSE 'extra' END AS drift
FROM expected e FULL JOIN configured c
  ON e.device = c.device AND e.interface = c.interface AND e.subnet = c.subnet AND e.helper = c.helper
WHERE e.helper IS NULL OR c.helper IS NULL
