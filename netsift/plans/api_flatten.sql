-- Long-form records of the 'ports' endpoint over its key union; 'N/A' where a key is absent.
WITH ok AS (SELECT *, json_keys(body)[-1] AS k FROM api_responses WHERE status_code = 200 AND endpoint = 'ports'),
v AS (SELECT *, json_extract(body, '$."' || k || '"') AS val FROM ok),
r AS (
  SELECT response_id, device, 0 AS record_no, val AS rec FROM v WHERE json_type(val) = 'OBJECT'
  UNION ALL
  SELECT response_id, device, i AS record_no, json_extract(val, '$[' || i || ']') AS rec
  FROM (SELECT *, unnest(range(CAST(json_array_length(val) AS BIGINT))) AS i FROM v WHERE json_type(val) = 'ARRAY')
), keys AS (SELECT DISTINCT unnest(json_keys(rec)) AS key FROM r WHERE json_type(rec) = 'OBJECT')
SELECT r.response_id, r.device, CAST(r.record_no AS INTEGER) AS record_no, keys.key,
  CASE WHEN list_contains(coalesce(json_keys(r.rec), []), keys.key)
       THEN json_extract_string(r.rec, '$."' || keys.key || '"') ELSE 'N/A' END AS value
FROM r, keys
