-- Measure arrays lined up with the time array by position.
WITH parsed AS (
  SELECT ingest_ts, city_id,
         json_transform(payload, '{"hourly":{"time":["VARCHAR"],"temperature_2m":["DECIMAL(18,6)"],"relative_humidity_2m":["DECIMAL(18,6)"],"precipitation":["DECIMAL(18,6)"]}}').hourly AS h
  FROM weather_raw
), positions AS (SELECT *, generate_subscripts(h.time, 1) AS i FROM parsed)
SELECT ingest_ts, city_id, i AS position, h.time[i] AS ts_text,
       h.temperature_2m[i] AS temperature_c, h.relative_humidity_2m[i] AS humidity_pct, h.precipitation[i] AS precipitation_mm
FROM positions
