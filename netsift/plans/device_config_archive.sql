-- Lines of each device's latest running config, when that capture is usable.
WITH latest AS (SELECT device, arg_max(text, (captured_at, text)) AS text FROM cli_captures
                WHERE command = 'show running-config' GROUP BY device),
u AS (SELECT * FROM latest WHERE NOT regexp_full_match(text, '\s*') AND NOT contains(text, 'Invalid input')
        AND NOT contains(text, 'No such file') AND NOT contains(text, '%Error opening'))
SELECT device, CAST(unnest(range(len(string_split(replace(text, chr(13), ''), chr(10))))) AS INTEGER) AS line_no,
  unnest(string_split(replace(text, chr(13), ''), chr(10))) AS line
FROM u
