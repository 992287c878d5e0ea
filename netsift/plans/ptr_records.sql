-- Reverse-DNS name per queried IP from its latest lookup, '.com' names only.
WITH latest AS (
  SELECT device AS ip, arg_max(text, (captured_at, text)) AS text FROM cli_captures
  WHERE starts_with(command, 'nslookup ') GROUP BY device
), names AS (
  SELECT ip, list_filter(regexp_extract_all(replace(text, chr(13), ''), 'Name:\s+(\S+)', 1),
                         lambda n: ends_with(n, '.com')) AS n FROM latest
)
SELECT ip, coalesce(n[-1], 'Not found') AS dns FROM names
