-- Every distinct event with the asset columns of its exact MAC.
WITH ev AS (SELECT DISTINCT event_id, calling_station_id FROM auth_log),
pairs AS (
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
SELECT ev.event_id, ev.calling_station_id,
  CASE WHEN dim.mac IS NULL THEN 'Not Found' ELSE dim.cmdb_asset END,
  CASE WHEN dim.mac IS NULL THEN 'Not Found' ELSE dim.cmdb_status END,
  CASE WHEN dim.mac IS NULL THEN 'Not Found' ELSE dim.cmdb_class END,
  CASE WHEN dim.mac IS NULL THEN 'Not Found' ELSE dim.cmdb_location END,
  CASE WHEN dim.mac IS NULL THEN 'Not Found' ELSE dim.cmdb_url END
FROM ev LEFT JOIN dim ON ev.calling_station_id = dim.mac
