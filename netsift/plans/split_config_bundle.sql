-- Per-host ordered command lines of saved multi-host bundles.
WITH l AS (
  SELECT bundle_id, unnest(string_split(replace(text, chr(13), ''), chr(10))) AS line,
    unnest(range(len(string_split(replace(text, chr(13), ''), chr(10))))) AS line_no
  FROM config_bundles
), k AS (SELECT * FROM l WHERE line_no > 0 AND NOT starts_with(line, '##') AND NOT regexp_full_match(line, '#+')),
b AS (SELECT *, regexp_full_match(line, '!!!.*[^!].*!!!') AS banner FROM k),
s AS (SELECT *, max(CASE WHEN banner THEN line_no END) OVER (PARTITION BY bundle_id ORDER BY line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sec FROM b),
d AS (SELECT s.*, regexp_replace(x.line, '^!+|!+$', '', 'g') AS device
      FROM s LEFT JOIN b x ON x.bundle_id = s.bundle_id AND x.line_no = s.sec),
body AS (SELECT *, max(coalesce(sec, -1)) OVER (PARTITION BY bundle_id, device) AS last_sec
         FROM d)
SELECT bundle_id, device, CAST(row_number() OVER (PARTITION BY bundle_id, device ORDER BY line_no) AS INTEGER) AS seq,
  line AS command
FROM body WHERE NOT banner AND coalesce(sec, -1) = last_sec
