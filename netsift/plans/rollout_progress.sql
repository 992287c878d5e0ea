-- Outcome per device of each ordered rollout; the first rejected command halts it.
WITH d AS (
  SELECT run_id, device_no, max(device) AS device,
    arg_min(error, (seq IS NOT NULL, seq)) FILTER (WHERE error IS NOT NULL) AS err,
    bool_or(coalesce(contains(response, 'Invalid input'), false)) AS invalid
  FROM push_transcripts GROUP BY run_id, device_no
), h AS (SELECT *, min(CASE WHEN invalid THEN device_no END) OVER (PARTITION BY run_id) AS halt FROM d)
SELECT run_id, device_no, device,
  CASE WHEN halt IS NULL OR device_no < halt THEN coalesce(err, 'Successful')
       WHEN device_no = halt THEN 'Invalid input' ELSE 'Not attempted' END AS result
FROM h
