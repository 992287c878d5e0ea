-- Per switch: distinct wired endpoints of the window and how many have no asset.
WITH ev AS (
  SELECT DISTINCT device_name, calling_station_id FROM auth_log
  WHERE "timestamp" > TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 10 DAY
    AND username IS NOT NULL AND username NOT IN ('DUMMY', 'ISEDUMMY')
    AND calling_station_id IS NOT NULL
    AND access_service IS NOT NULL AND access_service <> 'Wireless 802.1x'
), dim AS (
  SELECT DISTINCT upper(a.mac) AS mac
  FROM asset_macs a JOIN cmdb_ci c ON lower(a.asset_name) = lower(c.name)
  WHERE a.mac IS NOT NULL AND a.cmdb_url IS NOT NULL AND a.cmdb_status IS NOT NULL
    AND NOT contains(lower(a.cmdb_status), 'retired')
)
SELECT device_name, count(*) AS endpoints, count(*) FILTER (WHERE dim.mac IS NULL) AS unknown,
  100.0 * count(*) FILTER (WHERE dim.mac IS NULL) / count(*) AS unknown_pct
FROM ev LEFT JOIN dim ON ev.calling_station_id = dim.mac
GROUP BY device_name
