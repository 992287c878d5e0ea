-- Tracked IP per MAC of each device-tracking capture; the last line of a MAC wins.
WITH c AS (SELECT device, captured_at, max(text) AS text FROM cli_captures
           WHERE command = 'show ip device tracking all' GROUP BY device, captured_at),
l AS (SELECT device, captured_at, unnest(string_split(replace(text, chr(13), ''), chr(10))) AS line,
             unnest(range(len(string_split(replace(text, chr(13), ''), chr(10))))) AS line_no FROM c),
m AS (SELECT device, captured_at, line_no,
   regexp_extract(line, '^(\S+)\s+([0-9]{1,3}(?:\.[0-9]{1,3}){3})\s+([0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4})\s+(\S+)', 3) AS mac,
   regexp_extract(line, '^(\S+)\s+([0-9]{1,3}(?:\.[0-9]{1,3}){3})\s+([0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4})\s+(\S+)', 2) AS ip
   FROM l WHERE regexp_matches(line, '^(\S+)\s+([0-9]{1,3}(?:\.[0-9]{1,3}){3})\s+([0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4})\s+(\S+)'))
SELECT device, captured_at, mac, arg_max(ip, line_no) AS ip FROM m GROUP BY device, captured_at, mac
