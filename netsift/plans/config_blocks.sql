-- Interface blocks of every running config with their space-indented child lines.
WITH c AS (SELECT device, captured_at, max(text) AS text FROM cli_captures
           WHERE command = 'show running-config' GROUP BY device, captured_at),
l AS (SELECT device, captured_at, unnest(string_split(replace(text, chr(13), ''), chr(10))) AS line,
             unnest(range(len(string_split(replace(text, chr(13), ''), chr(10))))) AS line_no FROM c),
m AS (SELECT *, regexp_matches(line, '^interface \S+') AS hdr,
        regexp_matches(line, '^interface \S+') OR NOT starts_with(line, ' ') AS boundary FROM l),
o AS (SELECT *, max(CASE WHEN boundary THEN line_no END) OVER (PARTITION BY device, captured_at ORDER BY line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS open_no FROM m),
ch AS (SELECT o.device, o.captured_at, o.open_no AS owner, list(o.line ORDER BY o.line_no) AS lines
       FROM o JOIN m b ON b.device = o.device AND b.captured_at = o.captured_at AND b.line_no = o.open_no
       WHERE starts_with(o.line, ' ') AND b.hdr GROUP BY ALL),
h AS (SELECT device, captured_at, line_no AS owner, regexp_extract(line, '^interface \S+', 0) AS key FROM m WHERE hdr),
blk AS (SELECT h.device, h.captured_at, h.key, h.owner, coalesce(ch.lines, []) AS lines
        FROM h LEFT JOIN ch ON ch.device = h.device AND ch.captured_at = h.captured_at AND ch.owner = h.owner)
SELECT device, captured_at, key, arg_max(lines, owner) AS lines FROM blk GROUP BY device, captured_at, key
