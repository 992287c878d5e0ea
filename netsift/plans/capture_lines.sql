-- Numbered lines of every distinct capture, line endings normalized.
WITH c AS (SELECT device, command, captured_at, max(text) AS text FROM cli_captures GROUP BY ALL)
SELECT device, command, captured_at,
  CAST(unnest(range(len(string_split(replace(text, chr(13), ''), chr(10))))) AS INTEGER) AS line_no,
  unnest(string_split(replace(text, chr(13), ''), chr(10))) AS line
FROM c
