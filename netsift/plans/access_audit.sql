-- Recent wired authentications at site prefix 'kel', enriched with the asset
-- dimension, ranked newest first.
WITH ev AS (
  SELECT DISTINCT * FROM auth_log
  WHERE "timestamp" > TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 10 DAY
    AND username IS NOT NULL AND username NOT IN ('DUMMY', 'ISEDUMMY')
    AND calling_station_id IS NOT NULL
    AND access_service IS NOT NULL AND access_service <> 'Wireless 802.1x'
    AND starts_with(device_name, 'kel')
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
)
SELECT ev.event_id,
  CAST(row_number() OVER (ORDER BY ev."timestamp" DESC, ev.event_id ASC) AS INTEGER) AS rank,
  strftime(timezone('UTC', ev."timestamp"), '%Y-%m-%d %H:%M:%S') AS "timestamp",
  ev.calling_station_id, ev.device_name AS sw_name, ev.nas_port_id AS sw_port, ev.ise_node,
  ev.policy_set_name, ev.access_service, ev.authentication_method AS auth_method,
  ev.authorization_rule AS authz_rule, ev.authorization_profiles AS authz_profiles,
  ev.endpoint_profile,
  CASE WHEN dim.mac IS NULL THEN 'Not Found' ELSE dim.cmdb_asset END AS cmdb_asset,
  CASE WHEN dim.mac IS NULL THEN 'Not Found' ELSE dim.cmdb_status END AS cmdb_status,
  CASE WHEN dim.mac IS NULL THEN 'Not Found' ELSE dim.cmdb_class END AS cmdb_class,
  CASE WHEN dim.mac IS NULL THEN 'Not Found' ELSE dim.cmdb_location END AS cmdb_location,
  CASE WHEN dim.mac IS NULL THEN 'Not Found' ELSE dim.cmdb_url END AS cmdb_url
FROM ev LEFT JOIN dim ON ev.calling_station_id = dim.mac
