-- Distinct non-empty endpoint MACs with their number of distinct events.
SELECT calling_station_id AS mac, count(DISTINCT event_id) AS events
FROM auth_log WHERE calling_station_id IS NOT NULL AND calling_station_id <> ''
GROUP BY calling_station_id
