-- Distinct events ranked newest first, ties by event_id.
SELECT event_id, "timestamp", row_number() OVER (ORDER BY "timestamp" DESC, event_id ASC) AS rank
FROM (SELECT DISTINCT event_id, "timestamp" FROM auth_log)
