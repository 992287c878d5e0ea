-- Per VLAN interface stanza with a relay: its address line, then its helper lines.
WITH c AS (SELECT device, captured_at, max(text) AS text FROM cli_captures
           WHERE command = 'show running-config' GROUP BY device, captured_at),
s AS (SELECT device, captured_at, unnest(string_split(replace(text, chr(13), ''), '!')) AS st,
        unnest(range(len(string_split(replace(text, chr(13), ''), '!')))) AS pos FROM c),
q AS (SELECT device, captured_at, pos, 'interface_Vlan' || regexp_extract(st, 'interface Vlan([0-9]+)', 1) AS svi,
        regexp_extract_all(st, '(ip address [^\n]*)', 1)[1:1] || regexp_extract_all(st, '(ip helper-address \S+)', 1) AS entries
      FROM s WHERE contains(st, 'interface Vlan') AND contains(st, 'ip helper-address'))
SELECT device, captured_at, svi, arg_max(entries, pos) AS entries FROM q GROUP BY ALL
