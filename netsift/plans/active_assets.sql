-- Asset dimension: one active asset per upper-cased MAC with its location.
WITH pairs AS (
  SELECT upper(a.mac) AS mac, a.asset_name AS cmdb_asset, a.cmdb_status, a.cmdb_class,
         c.location_dv AS cmdb_location, a.cmdb_url
  FROM asset_macs a JOIN cmdb_ci c ON lower(a.asset_name) = lower(c.name)
  WHERE a.mac IS NOT NULL AND a.cmdb_url IS NOT NULL AND a.cmdb_status IS NOT NULL
    AND NOT contains(lower(a.cmdb_status), 'retired')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY mac ORDER BY cmdb_asset DESC NULLS LAST,
    cmdb_status DESC NULLS LAST, cmdb_class DESC NULLS LAST, cmdb_location DESC NULLS LAST,
    cmdb_url DESC NULLS LAST) AS rn
  FROM pairs
)
SELECT mac, cmdb_asset, cmdb_status, cmdb_class, cmdb_location, cmdb_url FROM ranked WHERE rn = 1
