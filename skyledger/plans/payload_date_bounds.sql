-- First and last date of each 200 weather response's labels, else its run date.
WITH t AS (
  SELECT city_id, run_date,
         list_filter(json_transform(body, '{"hourly":{"time":["VARCHAR"]}}').hourly.time, lambda x: x IS NOT NULL) AS labels
  FROM weather_response WHERE status = 200
)
SELECT city_id, run_date,
       coalesce(CAST(left(list_min(labels), 10) AS DATE), run_date) AS date_from,
       coalesce(CAST(left(list_max(labels), 10) AS DATE), run_date) AS date_to
FROM t
