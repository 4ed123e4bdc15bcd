-- Every element of each payload's time array with its 1-based position.
WITH parsed AS (
  SELECT ingest_ts, city_id, json_transform(payload, '{"hourly":{"time":["VARCHAR"]}}').hourly.time AS t
  FROM weather_raw
)
SELECT ingest_ts, city_id, i AS position, t[i] AS ts_text
FROM (SELECT *, generate_subscripts(t, 1) AS i FROM parsed)
