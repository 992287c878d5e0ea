-- One row per event_id with its copies and quarantine reason.
SELECT event_id, count(*) AS copies,
  (any_value(calling_station_id) IS NULL OR any_value(calling_station_id) = ''
   OR any_value(username) IS NULL) AS quarantined,
  CASE WHEN any_value(calling_station_id) IS NULL OR any_value(calling_station_id) = '' THEN 'no_mac'
       WHEN any_value(username) IS NULL THEN 'no_user' END AS reason
FROM auth_log GROUP BY event_id
