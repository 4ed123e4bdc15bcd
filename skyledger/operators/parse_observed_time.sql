-- Each distinct non-null time label with its zoneless timestamp and date.
WITH labels AS (
  SELECT DISTINCT unnest(json_transform(payload, '{"hourly":{"time":["VARCHAR"]}}').hourly.time) AS ts_text
  FROM weather_raw
)
SELECT ts_text, strptime(ts_text, '%Y-%m-%dT%H:%M') AS observed_ts,
       CAST(strptime(ts_text, '%Y-%m-%dT%H:%M') AS DATE) AS observed_date
FROM labels WHERE ts_text IS NOT NULL
