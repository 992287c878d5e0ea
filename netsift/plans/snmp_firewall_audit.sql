-- Per device: SNMP settings and first firewall zone details of the latest responses, secrets masked.
WITH ok AS (SELECT * FROM api_responses WHERE status_code = 200
            AND endpoint IN ('services/snmpd', 'firewall/zones')),
latest AS (SELECT device, endpoint, arg_max(body, (fetched_at, response_id)) AS body FROM ok GROUP BY ALL),
d AS (SELECT device, max(CASE WHEN endpoint = 'services/snmpd' THEN body END) AS s,
        max(CASE WHEN endpoint = 'firewall/zones' THEN body END) AS f FROM latest GROUP BY device)
SELECT device,
  CASE WHEN coalesce(json_exists(s, '$.snmpd.enabled'), false) THEN json_extract_string(s, '$.snmpd.enabled') ELSE 'Not found!' END AS enabled,
  CASE WHEN coalesce(json_exists(s, '$.snmpd.port'), false) THEN json_extract_string(s, '$.snmpd.port') ELSE 'Not found!' END AS port,
  CASE WHEN coalesce(json_exists(s, '$.snmpd.protocol'), false) THEN json_extract_string(s, '$.snmpd.protocol') ELSE 'Not found!' END AS protocol,
  CASE WHEN coalesce(json_exists(s, '$.snmpd.security_level'), false) THEN json_extract_string(s, '$.snmpd.security_level') ELSE 'Not found!' END AS security_level,
  CASE WHEN coalesce(json_exists(s, '$.snmpd.security_name'), false) THEN json_extract_string(s, '$.snmpd.security_name') ELSE 'Not found!' END AS security_name,
  CASE WHEN coalesce(json_exists(s, '$.snmpd.auth_protocol'), false) THEN json_extract_string(s, '$.snmpd.auth_protocol') ELSE 'Not found!' END AS auth_protocol,
  CASE WHEN coalesce(json_exists(s, '$.snmpd.auth_password'), false)
       THEN CASE WHEN json_extract_string(s, '$.snmpd.auth_password') IS NOT NULL THEN '********' END ELSE 'Not found!' END AS auth_password,
  CASE WHEN coalesce(json_exists(s, '$.snmpd.auth_use_plaintext'), false) THEN json_extract_string(s, '$.snmpd.auth_use_plaintext') ELSE 'Not found!' END AS auth_use_plaintext,
  CASE WHEN coalesce(json_exists(s, '$.snmpd.priv_protocol'), false) THEN json_extract_string(s, '$.snmpd.priv_protocol') ELSE 'Not found!' END AS priv_protocol,
  CASE WHEN coalesce(json_exists(s, '$.snmpd.priv_password'), false)
       THEN CASE WHEN json_extract_string(s, '$.snmpd.priv_password') IS NOT NULL THEN '********' END ELSE 'Not found!' END AS priv_password,
  CASE WHEN coalesce(json_exists(s, '$.snmpd.priv_use_plaintext'), false) THEN json_extract_string(s, '$.snmpd.priv_use_plaintext') ELSE 'Not found!' END AS priv_use_plaintext,
  CASE WHEN coalesce(json_exists(s, '$.snmpd.engine_id'), false) THEN json_extract_string(s, '$.snmpd.engine_id') ELSE 'Not found!' END AS engine_id,
  CASE WHEN coalesce(json_exists(s, '$.snmpd.enable_secure_snmp'), false) THEN json_extract_string(s, '$.snmpd.enable_secure_snmp') ELSE 'Not found!' END AS enable_secure_snmp,
  CASE WHEN coalesce(json_exists(s, '$.snmpd.enable_legacy_versions'), false) THEN json_extract_string(s, '$.snmpd.enable_legacy_versions') ELSE 'Not found!' END AS enable_legacy_versions,
  CASE WHEN coalesce(json_exists(f, '$.firewall_zones[0].physifs'), false) THEN json_extract_string(f, '$.firewall_zones[0].physifs') ELSE 'Not found!' END AS fw_intfs,
  CASE WHEN coalesce(json_exists(f, '$.firewall_zones[0].address_filters[2].services'), false) THEN json_extract_string(f, '$.firewall_zones[0].address_filters[2].services') ELSE 'Not found!' END AS fw_services,
  CASE WHEN coalesce(json_exists(f, '$.firewall_zones[0].address_filters[2].source_address'), false) THEN json_extract_string(f, '$.firewall_zones[0].address_filters[2].source_address') ELSE 'Not found!' END AS fw_src
FROM d
