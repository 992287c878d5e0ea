-- Each distinct support group with its routing code.
SELECT support_group,
  CASE WHEN contains(lower(support_group), 'commercial') THEN 'CMM'
       WHEN contains(lower(support_group), 'manufacturing') THEN 'MFG'
       WHEN contains(lower(support_group), 'data center') THEN 'DC'
       WHEN contains(lower(support_group), 'wan') THEN 'WAN'
       WHEN contains(lower(support_group), 'border') THEN 'BOR'
       ELSE 'NOT' END AS group_code
FROM (SELECT DISTINCT u_secondary_support_group_dv AS support_group FROM cmdb_ci)
