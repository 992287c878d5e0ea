-- Every endpoint export row with the reverse-DNS name of its IP.
WITH latest AS (
  SELECT device AS ip, arg_max(text, (captured_at, text)) AS text FROM cli_captures
  WHERE starts_with(command, 'nslookup ') GROUP BY device
), ptr AS (
  SELECT ip, coalesce(list_filter(regexp_extract_all(replace(text, chr(13), ''), 'Name:\s+(\S+)', 1),
                                  lambda n: ends_with(n, '.com'))[-1], 'Not found') AS dns FROM latest
)
SELECT e.device, e.interface, e.vlan, e.mac, e.ip, coalesce(p.dns, 'Not found') AS dns, e.vendor, e.description,
  e.neighbour, e.neighbour_model, e.neighbour_capabilities
FROM switch_endpoints e LEFT JOIN ptr p ON p.ip = e.ip
