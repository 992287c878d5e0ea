-- Per run and device, the first failure in command order, else OK.
WITH f AS (
  SELECT run_id, device, seq, coalesce(error, 'Invalid input') AS status,
    (error IS NOT NULL OR coalesce(contains(response, 'Invalid input'), false)) AS failed
  FROM push_transcripts
)
SELECT run_id, device,
  coalesce(arg_min(status, (seq IS NOT NULL, seq)) FILTER (WHERE failed), 'OK') AS status
FROM f GROUP BY run_id, device
