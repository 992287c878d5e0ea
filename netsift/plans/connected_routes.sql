-- Connected subnet per interface of each routing-table capture; the last line wins.
WITH c AS (SELECT device, captured_at, max(text) AS text FROM cli_captures
           WHERE command = 'show ip route connected' GROUP BY device, captured_at),
l AS (SELECT device, captured_at, unnest(string_split(replace(text, chr(13), ''), chr(10))) AS line,
             unnest(range(len(string_split(replace(text, chr(13), ''), chr(10))))) AS line_no FROM c),
m AS (SELECT device, captured_at, line_no,
        regexp_extract(line, '^C[ \t]+(\S+) is directly connected, (\S+)\s*$', 1) AS subnet,
        regexp_extract(line, '^C[ \t]+(\S+) is directly connected, (\S+)\s*$', 2) AS interface
      FROM l WHERE regexp_matches(line, '^C[ \t]+(\S+) is directly connected, (\S+)\s*$'))
SELECT device, captured_at, interface, arg_max(subnet, line_no) AS subnet
FROM m GROUP BY device, captured_at, interface
