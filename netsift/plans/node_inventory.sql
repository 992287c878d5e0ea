-- Console-server inventory from the API, reverse DNS and the CMDB, one row per node.
WITH ptr_latest AS (
  SELECT device AS ip, arg_max(text, (captured_at, text)) AS text FROM cli_captures
  WHERE starts_with(command, 'nslookup ') GROUP BY device
), ptr AS (
  SELECT ip, coalesce(list_filter(regexp_extract_all(replace(text, chr(13), ''), 'Name:\s+(\S+)', 1),
                                  lambda n: ends_with(n, '.com'))[-1], 'Not found') AS dns FROM ptr_latest
), oob AS (
  SELECT * FROM (
    SELECT lower(name) AS name_key, model_id_dv, install_status_dv, location_dv, location_region,
      u_secondary_support_group_dv, row_number() OVER (PARTITION BY lower(name) ORDER BY
      model_id_dv DESC NULLS LAST, install_status_dv DESC NULLS LAST, location_dv DESC NULLS LAST,
      location_region DESC NULLS LAST, u_secondary_support_group_dv DESC NULLS LAST) AS rn
    FROM cmdb_ci
    WHERE sys_class_name = 'cmdb_ci_oob_console' AND contains(lower(manufacturer_dv), 'northgate')
  ) WHERE rn = 1
), n AS (
  SELECT *, list_transform(list_filter(coalesce(interfaces, []), lambda i: i.ipv4_addr IS NOT NULL
      AND NOT contains(i.ipv4_addr, '192.168.') AND NOT contains(coalesce(i.name, ''), 'wan')
      AND NOT contains(coalesce(i.name, ''), 'Cellular Modem')),
      lambda i: coalesce(i.name, '') || ' ' || i.ipv4_addr) AS ips
  FROM console_nodes
), nr AS (
  SELECT *, coalesce(nullif(regexp_extract(array_to_string(ips, ' '), '([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)', 1), ''), 'No') AS node_ip,
    runtime_status.change_delta AS s FROM n
), u AS (
  SELECT *, s // 86400 AS d, (s % 86400) // 3600 AS h, (s % 3600) // 60 AS m, s % 60 AS x FROM nr
), inv AS (
  SELECT u.id, lower(u.name) AS Device, u.ips AS IP, u.mac_address AS Mac_address, u.firmware_version AS Firmware_version,
    u.serial_number AS Serial_number, u.enrollment_bundle AS Enrollment_bundle,
    u.runtime_status.connection_status AS Connection_status, u.cellhealth_runtime_status.status AS Cell_Health,
    u.model AS Model,
    CASE WHEN u.node_ip = 'No' THEN 'Not found' ELSE coalesce(ptr.dns, 'Not found') END AS PTR,
    CASE WHEN oob.name_key IS NULL THEN 'Not found' ELSE oob.model_id_dv END AS CMDB_model,
    CASE WHEN oob.name_key IS NULL THEN 'Not found' ELSE oob.install_status_dv END AS CMDB_install_Status,
    CASE WHEN oob.name_key IS NULL THEN 'Not found' ELSE oob.location_dv END AS CMDB_Location,
    CASE WHEN oob.name_key IS NULL THEN 'Not found' ELSE oob.location_region END AS CMDB_Region,
    CASE WHEN u.s IS NULL THEN NULL
      WHEN u.d > 0 THEN u.d || ' day' || CASE WHEN u.d = 1 THEN '' ELSE 's' END || ', ' || u.h || ' hour' || CASE WHEN u.h = 1 THEN '' ELSE 's' END || ', ' || u.m || ' minute' || CASE WHEN u.m = 1 THEN '' ELSE 's' END || ' and ' || u.x || ' second' || CASE WHEN u.x = 1 THEN '' ELSE 's' END
      WHEN u.h > 0 THEN u.h || ' hour' || CASE WHEN u.h = 1 THEN '' ELSE 's' END || ', ' || u.m || ' minute' || CASE WHEN u.m = 1 THEN '' ELSE 's' END || ' and ' || u.x || ' second' || CASE WHEN u.x = 1 THEN '' ELSE 's' END
      WHEN u.m > 0 THEN u.m || ' minute' || CASE WHEN u.m = 1 THEN '' ELSE 's' END || ' and ' || u.x || ' second' || CASE WHEN u.x = 1 THEN '' ELSE 's' END
      ELSE u.x || ' second' || CASE WHEN u.x = 1 THEN '' ELSE 's' END END AS Last_status_change
  FROM u LEFT JOIN ptr ON ptr.ip = u.node_ip LEFT JOIN oob ON oob.name_key = lower(u.name)
)
SELECT * FROM inv
