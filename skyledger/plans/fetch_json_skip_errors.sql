-- Every active city's air-quality response for the day before the latest run date.
WITH run AS (SELECT CAST(max(run_date) - INTERVAL 1 DAY AS DATE) AS d FROM weather_response),
fetched AS (
  SELECT c.city_id, (SELECT d FROM run) AS day, a.status, a.body FROM dim_city c
  LEFT JOIN aq_response a ON a.city_id = c.city_id AND a.day = (SELECT d FROM run)
  WHERE c.active
), bad AS (
  SELECT * FROM fetched
  WHERE status IS NULL OR (status = 200 AND NOT coalesce(
    json_valid(regexp_replace(body, '([\[,:]\s*)-?NaN', '\10', 'g'))
    AND json_type(regexp_replace(body, '([\[,:]\s*)-?NaN', '\10', 'g')) = 'OBJECT', false))
)
SELECT city_id, day, status, status = 200 AS ok, CASE WHEN status = 200 THEN body END AS body
FROM fetched WHERE (SELECT count(*) FROM bad) = 0
