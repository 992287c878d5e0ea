-- Per switch port over all distinct events: events, endpoints, distinct
-- authorization profiles, the most given profile (ties to the smaller text),
-- first and last time seen, and whether it was given more than one profile.
WITH e AS (
  SELECT DISTINCT event_id, timestamp, calling_station_id, device_name, nas_port_id, authorization_profiles
  FROM auth_log WHERE device_name IS NOT NULL AND nas_port_id IS NOT NULL
), p AS (
  SELECT device_name, nas_port_id, authorization_profiles AS profile, count(*) AS n
  FROM e WHERE authorization_profiles IS NOT NULL GROUP BY ALL
), top AS (
  SELECT device_name, nas_port_id, arg_min(profile, (-n, profile)) AS top_profile, max(n) AS top_profile_events
  FROM p GROUP BY ALL
)
SELECT t.device_name, t.nas_port_id, t.events, t.endpoints, t.profiles, top.top_profile,
       top.top_profile_events, t.first_seen, t.last_seen, t.profiles > 1 AS flapping
FROM (SELECT device_name, nas_port_id, count(*) AS events,
             count(DISTINCT CASE WHEN calling_station_id <> '' THEN calling_station_id END) AS endpoints,
             count(DISTINCT authorization_profiles) AS profiles,
             min(timestamp) AS first_seen, max(timestamp) AS last_seen
      FROM e GROUP BY ALL) t
LEFT JOIN top USING (device_name, nas_port_id)
