-- Serial number per device from its latest version output that has one.
WITH v AS (SELECT device, captured_at, replace(text, chr(13), '') AS text FROM cli_captures
           WHERE command = 'show version'),
w AS (SELECT * FROM v WHERE regexp_matches(text, '(?m)^Serial number')),
latest AS (SELECT device, arg_max(text, (captured_at, text)) AS text FROM w GROUP BY device)
SELECT device, nullif(regexp_extract(text, '(?m)^Serial number[ \t]*:?[ \t]*([^\s:]\S*)?', 1), '') AS serial
FROM latest
