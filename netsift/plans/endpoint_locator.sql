-- Where each endpoint MAC (canonical form) was last seen, with its IP, DNS name and asset.
WITH c AS (SELECT device, command, captured_at, max(text) AS text FROM cli_captures
           WHERE command IN ('show mac address-table', 'show ip device tracking all') GROUP BY ALL),
l AS (SELECT device, command, captured_at, unnest(string_split(replace(text, chr(13), ''), chr(10))) AS line,
             unnest(range(len(string_split(replace(text, chr(13), ''), chr(10))))) AS line_no FROM c),
t AS (SELECT device, captured_at, regexp_extract_all(line, '\S+') AS tok FROM l WHERE command = 'show mac address-table'),
r AS (SELECT device, captured_at, tok[1] AS vlan, tok[2] AS raw, tok[3] AS type, tok[4] AS port FROM t
      WHERE len(tok) >= 4 AND contains(tok[2], '.') AND tok[1] <> 'All'),
norm AS (SELECT *, replace(replace(replace(upper(raw), '.', ''), '-', ''), ':', '') AS b FROM r),
cr AS (SELECT *, regexp_replace(substr(b, 1, 10), '(..)', '\1:', 'g') || substr(b, 11) AS mac FROM norm),
last AS (SELECT mac, arg_max((captured_at, device, port, vlan, type), (captured_at, device, port, vlan, type)) AS s
         FROM cr GROUP BY mac),
trk AS (
  SELECT device, captured_at,
   regexp_extract(line, '^(\S+)\s+([0-9]{1,3}(?:\.[0-9]{1,3}){3})\s+([0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4})\s+(\S+)', 3) AS raw,
   arg_max(regexp_extract(line, '^(\S+)\s+([0-9]{1,3}(?:\.[0-9]{1,3}){3})\s+([0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4})\s+(\S+)', 2), line_no) AS ip
  FROM l WHERE command = 'show ip device tracking all'
    AND regexp_matches(line, '^(\S+)\s+([0-9]{1,3}(?:\.[0-9]{1,3}){3})\s+([0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4})\s+(\S+)')
  GROUP BY ALL
), trkc AS (
  SELECT device, captured_at, regexp_replace(substr(b, 1, 10), '(..)', '\1:', 'g') || substr(b, 11) AS mac, max(ip) AS ip
  FROM (SELECT *, replace(replace(replace(upper(raw), '.', ''), '-', ''), ':', '') AS b FROM trk) GROUP BY ALL
), ptr_latest AS (
  SELECT device AS ip, arg_max(text, (captured_at, text)) AS text FROM cli_captures
  WHERE starts_with(command, 'nslookup ') GROUP BY device
), ptr AS (
  SELECT ip, coalesce(list_filter(regexp_extract_all(replace(text, chr(13), ''), 'Name:\s+(\S+)', 1),
                                  lambda n: ends_with(n, '.com'))[-1], 'Not found') AS dns FROM ptr_latest
), pairs AS (
  SELECT upper(a.mac) AS mac, a.asset_name AS cmdb_asset, a.cmdb_status, a.cmdb_class,
         c.location_dv AS cmdb_location, a.cmdb_url
  FROM asset_macs a JOIN cmdb_ci c ON lower(a.asset_name) = lower(c.name)
  WHERE a.mac IS NOT NULL AND a.cmdb_url IS NOT NULL AND a.cmdb_status IS NOT NULL
    AND NOT contains(lower(a.cmdb_status), 'retired')
), dim AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY mac ORDER BY cmdb_asset DESC NULLS LAST,
      cmdb_status DESC NULLS LAST, cmdb_class DESC NULLS LAST, cmdb_location DESC NULLS LAST,
      cmdb_url DESC NULLS LAST) AS rn
    FROM pairs) WHERE rn = 1
), dimc AS (
  SELECT regexp_replace(substr(b, 1, 10), '(..)', '\1:', 'g') || substr(b, 11) AS mac, max(cmdb_asset) AS cmdb_asset
  FROM (SELECT *, replace(replace(replace(upper(mac), '.', ''), '-', ''), ':', '') AS b FROM dim) GROUP BY 1
)
SELECT last.mac, last.s[2] AS device, last.s[4] AS vlan, last.s[3] AS port, last.s[1] AS last_seen,
  trkc.ip, ptr.dns, dimc.cmdb_asset
FROM last
LEFT JOIN trkc ON trkc.device = last.s[2] AND trkc.captured_at = last.s[1] AND trkc.mac = last.mac
LEFT JOIN ptr ON ptr.ip = trkc.ip
LEFT JOIN dimc ON dimc.mac = last.mac
