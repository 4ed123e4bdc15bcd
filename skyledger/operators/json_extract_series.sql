-- The four modelled hourly arrays of each stored payload.
WITH parsed AS (
  SELECT ingest_ts, city_id,
         json_transform(payload, '{"hourly":{"time":["VARCHAR"],"temperature_2m":["DECIMAL(18,6)"],"relative_humidity_2m":["DECIMAL(18,6)"],"precipitation":["DECIMAL(18,6)"]}}').hourly AS h
  FROM weather_raw
)
SELECT ingest_ts, city_id, h.time AS time, h.temperature_2m AS temperature_2m,
       h.relative_humidity_2m AS relative_humidity_2m, h.precipitation AS precipitation
FROM parsed
