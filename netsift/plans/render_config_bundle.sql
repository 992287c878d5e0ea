-- Bundle text per host list: a Configuration line, then per host a banner block and its commands.
WITH items AS (
  SELECT path, kind, list_filter(list_transform(string_split(replace(text, chr(13), ''), chr(10)),
           lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS it
  FROM input_files WHERE kind IN ('hosts', 'commands')
), e AS (SELECT path, kind, it, unnest(range(1, len(it) + 1)) AS pos FROM items),
plan AS (
  SELECT h.path AS list, h.pos AS host_pos, h.it[h.pos] AS device, c.pos AS seq, c.it[c.pos] AS command,
    len(c.it) AS n
  FROM e h JOIN e c ON h.kind = 'hosts' AND c.kind = 'commands' AND regexp_matches(h.path, '/hosts_[^/]*$')
    AND c.path = regexp_replace(h.path, '/hosts_([^/]*)$', '/commands_\1')
), w AS (SELECT *, greatest(60, length(device) + 6) AS width, 1 + (host_pos - 1) * (n + 3) AS base FROM plan)
SELECT DISTINCT list, 1 AS line_no, 'Configuration' AS line FROM w
UNION ALL SELECT list, CAST(base + 1 AS INTEGER), repeat('#', 60) FROM w WHERE seq = 1
UNION ALL SELECT list, CAST(base + 2 AS INTEGER), repeat('!', (width - length(device)) // 2) || device
  || repeat('!', width - length(device) - (width - length(device)) // 2) FROM w WHERE seq = 1
UNION ALL SELECT list, CAST(base + 3 AS INTEGER), repeat('#', 60) FROM w WHERE seq = 1
UNION ALL SELECT list, CAST(base + 3 + seq AS INTEGER), command FROM w
