-- Every active city's weather response for the latest run date; no rows when any fails.
WITH run AS (SELECT max(run_date) AS r FROM weather_response),
fetched AS (
  SELECT c.city_id, w.status, w.body FROM dim_city c
  LEFT JOIN weather_response w ON w.city_id = c.city_id AND w.run_date = (SELECT r FROM run)
  WHERE c.active
), bad AS (
  SELECT * FROM fetched
  WHERE status IS NULL OR status <> 200 OR NOT coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false)
)
SELECT city_id, status, body FROM fetched WHERE (SELECT count(*) FROM bad) = 0
