-- Locations of switches with the console servers there.
WITH s AS (
  SELECT location_dv AS location, count(DISTINCT lower(name)) AS switches FROM cmdb_ci
  WHERE sys_class_name = 'cmdb_ci_ip_switch' AND location_dv IS NOT NULL GROUP BY ALL
), oob AS (
  SELECT lower(name) AS name, location_dv, row_number() OVER (PARTITION BY lower(name) ORDER BY model_id_dv DESC NULLS LAST,
    install_status_dv DESC NULLS LAST, location_dv DESC NULLS LAST) AS n
  FROM cmdb_ci WHERE sys_class_name = 'cmdb_ci_oob_console' AND contains(lower(manufacturer_dv), 'northgate')
), c AS (
  SELECT o.location_dv AS location, count(*) AS consoles,
         count(*) FILTER (WHERE runtime_status.connection_status = 'connected') AS connected
  FROM console_nodes k JOIN oob o ON lower(k.name) = o.name AND o.n = 1 GROUP BY ALL
)
SELECT location, switches, coalesce(consoles, 0) AS consoles, coalesce(connected, 0) AS connected,
       coalesce(connected, 0) > 0 AS covered
FROM s LEFT JOIN c USING (location)
