-- Distinct VLANs per device with the least interface carrying each.
SELECT device, vlan, min(interface) AS first_interface FROM switch_endpoints
WHERE vlan IS NOT NULL AND vlan <> '' GROUP BY device, vlan
