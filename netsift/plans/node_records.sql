-- One typed row per enrolled node with its usable management addresses.
WITH n AS (
  SELECT *, list_transform(list_filter(coalesce(interfaces, []), lambda i: i.ipv4_addr IS NOT NULL
      AND NOT contains(i.ipv4_addr, '192.168.') AND NOT contains(coalesce(i.name, ''), 'wan')
      AND NOT contains(coalesce(i.name, ''), 'Cellular Modem')),
      lambda i: coalesce(i.name, '') || ' ' || i.ipv4_addr) AS ips
  FROM console_nodes
)
SELECT id, name, model, firmware_version, serial_number, runtime_status.connection_status AS connection_status,
  runtime_status.change_delta AS change_delta, cellhealth_runtime_status.status AS cell_health, ips,
  coalesce(nullif(regexp_extract(array_to_string(ips, ' '), '([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)', 1), ''), 'No') AS node_ip
FROM n
