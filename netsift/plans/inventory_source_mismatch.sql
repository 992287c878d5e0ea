-- Console servers whose API and CMDB records disagree or lack a side.
WITH api AS (SELECT lower(name) AS name_key, max(model) AS model FROM console_nodes GROUP BY 1),
oob AS (
  SELECT name_key, model_id_dv FROM (
    SELECT lower(name) AS name_key, *, row_number() OVER (PARTITION BY lower(name) ORDER BY
      model_id_dv DESC NULLS LAST, install_status_dv DESC NULLS LAST, location_dv DESC NULLS LAST,
      location_region DESC NULLS LAST, u_secondary_support_group_dv DESC NULLS LAST) AS rn
    FROM cmdb_ci
    WHERE sys_class_name = 'cmdb_ci_oob_console' AND contains(lower(manufacturer_dv), 'northgate')
  ) WHERE rn = 1
)
SELECT coalesce(api.name_key, oob.name_key) AS name_key, api.name_key IS NOT NULL AS in_api,
  oob.name_key IS NOT NULL AS in_cmdb,
  CASE WHEN api.name_key IS NOT NULL AND oob.name_key IS NOT NULL AND api.model IS NOT NULL
            AND oob.model_id_dv IS NOT NULL THEN api.model <> oob.model_id_dv END AS model_differs
FROM api FULL JOIN oob ON api.name_key = oob.name_key
