-- Raw weather after appending the latest run date's 200 responses of active cities.
WITH run AS (SELECT max(run_date) AS r FROM weather_response),
responses AS (
  SELECT w.city_id, w.status, w.body FROM dim_city c JOIN weather_response w
    ON w.city_id = c.city_id AND w.run_date = (SELECT r FROM run)
  WHERE c.active
), labels AS (
  SELECT city_id, status, body,
         list_filter(json_transform(body, '{"hourly":{"time":["VARCHAR"]}}').hourly.time, lambda x: x IS NOT NULL) AS l
  FROM responses
), batch AS (
  SELECT timezone('UTC', CAST((SELECT r FROM run) AS TIMESTAMP) + INTERVAL 6 HOUR) AS ingest_ts, city_id,
         coalesce(CAST(left(list_min(l), 10) AS DATE), (SELECT r FROM run)) AS date_from,
         coalesce(CAST(left(list_max(l), 10) AS DATE), (SELECT r FROM run)) AS date_to,
         body AS payload
  FROM labels WHERE status = 200
)
SELECT ingest_ts, city_id, date_from, date_to, payload FROM weather_raw
UNION ALL SELECT * FROM batch
