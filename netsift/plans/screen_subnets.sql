-- Subnet-list lines after the header, flagged when not CIDR-shaped.
WITH f AS (SELECT path, list_filter(list_transform(string_split(replace(text, chr(13), ''), chr(10))[2:],
             lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS items
           FROM input_files WHERE kind = 'subnets')
SELECT path, CAST(i AS INTEGER) AS pos, items[i] AS item,
  regexp_matches(items[i], '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+/[0-9]+') AS valid
FROM (SELECT path, items, unnest(range(1, len(items) + 1)) AS i FROM f)
