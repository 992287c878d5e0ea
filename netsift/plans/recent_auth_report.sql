-- Non-'DUMMY' authentications of the ten days before 2026-12-01, every switch.
WITH ev AS (
  SELECT DISTINCT * FROM auth_log
  WHERE "timestamp" > TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 10 DAY
    AND username IS NOT NULL AND username <> 'DUMMY'
)
SELECT event_id,
  CAST(row_number() OVER (ORDER BY "timestamp" DESC, event_id ASC) AS INTEGER) AS rank,
  strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:%M:%S') AS "timestamp",
  calling_station_id, username, device_name, nas_port_id, ise_node, policy_set_name,
  access_service, authentication_method AS auth_method, authentication_protocol AS auth_protocol,
  authorization_rule AS authz_rule, authorization_profiles AS authz_profiles, response_time
FROM ev
