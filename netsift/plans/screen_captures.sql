-- Each distinct capture flagged empty, invalid or ok.
WITH c AS (SELECT device, command, captured_at, max(text) AS text FROM cli_captures
           GROUP BY device, command, captured_at)
SELECT device, command, captured_at,
  CASE WHEN regexp_full_match(text, '\s*') THEN 'empty'
       WHEN contains(text, 'Invalid input') OR contains(text, 'No such file')
            OR contains(text, '%Error opening') THEN 'invalid'
       ELSE 'ok' END AS status
FROM c
