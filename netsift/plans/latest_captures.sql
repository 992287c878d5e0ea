-- The newest capture per device and command, with its number of polls.
SELECT device, command, arg_max(captured_at, (captured_at, text)) AS captured_at,
  arg_max(text, (captured_at, text)) AS text, count(*) AS polls
FROM cli_captures GROUP BY device, command
