-- VLAN id and name per VLAN listing; a repeated id keeps its later line.
WITH c AS (SELECT device, captured_at, max(text) AS text FROM cli_captures
           WHERE command = 'show vlan brief' GROUP BY device, captured_at),
l AS (SELECT device, captured_at, unnest(string_split(replace(text, chr(13), ''), chr(10))) AS line,
             unnest(range(len(string_split(replace(text, chr(13), ''), chr(10))))) AS line_no FROM c),
v AS (SELECT device, captured_at, line_no,
        TRY_CAST(regexp_extract(line, '^([0-9]+)', 1) AS INTEGER) AS vlan_id,
        regexp_extract_all(line, '\S+')[2] AS vlan_name
      FROM l WHERE regexp_matches(line, '^[0-9]'))
SELECT device, captured_at, vlan_id, arg_max(vlan_name, line_no) AS vlan_name
FROM v GROUP BY device, captured_at, vlan_id
