-- Out-of-band console servers of the vendor, one per lower-cased name.
SELECT name_key, model_id_dv, install_status_dv, location_dv, location_region,
  u_secondary_support_group_dv
FROM (
  SELECT lower(name) AS name_key, *, row_number() OVER (PARTITION BY lower(name) ORDER BY
    model_id_dv DESC NULLS LAST, install_status_dv DESC NULLS LAST, location_dv DESC NULLS LAST,
    location_region DESC NULLS LAST, u_secondary_support_group_dv DESC NULLS LAST) AS rn
  FROM cmdb_ci
  WHERE sys_class_name = 'cmdb_ci_oob_console' AND contains(lower(manufacturer_dv), 'northgate')
) WHERE rn = 1
