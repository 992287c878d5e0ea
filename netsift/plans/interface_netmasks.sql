-- Every distinct netmask of saved configs as a prefix length.
WITH m AS (
  SELECT DISTINCT unnest(regexp_extract_all(replace(text, chr(13), ''), ' ip address (\S+) (\S+)', 2)) AS mask
  FROM cli_captures WHERE command = 'show running-config'
), p AS (SELECT mask, string_split(mask, '.') AS parts FROM m),
v AS (SELECT mask, parts, len(parts) = 4 AND list_bool_and(list_transform(parts,
        lambda x: x IN ('0', '128', '192', '224', '240', '248', '252', '254', '255'))) AS ok FROM p)
SELECT mask,
  CASE WHEN ok THEN '/' || CAST(list_sum(list_transform(parts, lambda x: bit_count(CAST(x AS INTEGER)))) AS VARCHAR)
       ELSE 'INVALID MASK!' END AS prefix,
  CASE WHEN ok THEN regexp_full_match(list_aggregate(list_transform(parts,
         lambda x: lpad(bin(CAST(x AS INTEGER)), 8, '0')), 'string_agg', ''), '1*0*') END AS contiguous
FROM v
