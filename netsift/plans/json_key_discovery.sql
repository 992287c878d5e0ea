-- Union of record keys per endpoint, numbered by first visit.
WITH ok AS (SELECT *, json_keys(body)[-1] AS k FROM api_responses WHERE status_code = 200),
v AS (SELECT *, json_extract(body, '$."' || k || '"') AS val FROM ok),
r AS (
  SELECT endpoint, fetched_at, response_id, 0 AS record_no, val AS rec FROM v WHERE json_type(val) = 'OBJECT'
  UNION ALL
  SELECT endpoint, fetched_at, response_id, i AS record_no, json_extract(val, '$[' || i || ']') AS rec
  FROM (SELECT *, unnest(range(CAST(json_array_length(val) AS BIGINT))) AS i FROM v WHERE json_type(val) = 'ARRAY')
), keys AS (
  SELECT endpoint, fetched_at, response_id, record_no, unnest(json_keys(rec)) AS key,
    unnest(range(len(json_keys(rec)))) AS key_no
  FROM r WHERE json_type(rec) = 'OBJECT'
), first AS (SELECT endpoint, key, min((fetched_at, response_id, record_no, key_no)) AS f FROM keys GROUP BY ALL)
SELECT endpoint, key, CAST(row_number() OVER (PARTITION BY endpoint ORDER BY f) AS INTEGER) AS pos FROM first
