-- Authentications of a MAC on another switch port than its previous one,
-- per exact MAC in (timestamp, event_id) order over distinct events.
WITH e AS (
  SELECT DISTINCT event_id, timestamp, calling_station_id, device_name, nas_port_id FROM auth_log
  WHERE calling_station_id IS NOT NULL AND calling_station_id <> ''
    AND device_name IS NOT NULL AND nas_port_id IS NOT NULL
), p AS (
  SELECT *, lag(device_name) OVER w AS old_switch, lag(nas_port_id) OVER w AS old_port FROM e
  WINDOW w AS (PARTITION BY calling_station_id ORDER BY timestamp, event_id)
)
SELECT calling_station_id AS mac, event_id, timestamp AS moved_at, old_switch, old_port,
       device_name AS new_switch, nas_port_id AS new_port
FROM p WHERE old_switch IS NOT NULL AND (device_name <> old_switch OR nas_port_id <> old_port)
