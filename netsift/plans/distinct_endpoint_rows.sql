-- Distinct export rows with their number of copies.
SELECT device, interface, vlan, mac, ip, vendor, description, neighbour, neighbour_model,
  neighbour_capabilities, count(*) AS copies
FROM switch_endpoints
GROUP BY ALL
