-- Non-blank trimmed lines of host-list files, numbered from 1.
WITH f AS (SELECT path, list_filter(list_transform(string_split(replace(text, chr(13), ''), chr(10)),
             lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS items
           FROM input_files WHERE kind = 'hosts')
SELECT path, CAST(i AS INTEGER) AS pos, items[i] AS item FROM (SELECT path, items, unnest(range(1, len(items) + 1)) AS i FROM f)
