-- Every host of a host list with the ordered commands of its command file.
WITH items AS (
  SELECT path, kind, list_filter(list_transform(string_split(replace(text, chr(13), ''), chr(10)),
           lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS it
  FROM input_files WHERE kind IN ('hosts', 'commands')
), e AS (SELECT path, kind, it, unnest(range(1, len(it) + 1)) AS pos FROM items)
SELECT h.path AS list, CAST(h.pos AS INTEGER) AS host_pos, h.it[h.pos] AS device,
  CAST(c.pos AS INTEGER) AS seq, c.it[c.pos] AS command
FROM e h JOIN e c ON h.kind = 'hosts' AND c.kind = 'commands'
  AND regexp_matches(h.path, '/hosts_[^/]*$')
  AND c.path = regexp_replace(h.path, '/hosts_([^/]*)$', '/commands_\1')
