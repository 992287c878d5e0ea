-- Each distinct endpoint IP as four octet rows.
WITH ips AS (SELECT DISTINCT ip FROM switch_endpoints WHERE ip IS NOT NULL AND ip <> ''),
parts AS (
  SELECT ip, string_split(ip, '.') AS p FROM ips
), x AS (
  SELECT ip, p, unnest(range(1, len(p) + 1)) AS octet_no FROM parts
), v AS (
  SELECT ip, p, octet_no,
    CASE WHEN regexp_full_match(p[octet_no], '[0-9]+') THEN TRY_CAST(p[octet_no] AS INTEGER) END AS dec
  FROM x
)
SELECT ip, CAST(octet_no AS INTEGER) AS octet_no, dec,
  CASE WHEN dec IS NOT NULL THEN '0b' || bin(dec) END AS bin,
  CASE WHEN dec IS NOT NULL THEN '0x' || lower(hex(dec)) END AS hex,
  (len(p) = 4 AND list_bool_and(list_transform(p, lambda e: regexp_full_match(e, '[0-9]+')
     AND coalesce(TRY_CAST(e AS INTEGER) <= 255, false)))) AS valid
FROM v
