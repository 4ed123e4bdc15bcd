-- Hourly rows with city details and the instant of each wall-clock label.
WITH parsed AS (
  SELECT city_id, ingest_ts, date_from, date_to, payload,
         json_transform(payload, '{"hourly":{"time":["VARCHAR"],"temperature_2m":["DECIMAL(18,6)"],"relative_humidity_2m":["DECIMAL(18,6)"],"precipitation":["DECIMAL(18,6)"]}}') AS j
  FROM weather_raw
), positions AS (
  SELECT *, generate_subscripts(j.hourly.time, 1) AS i FROM parsed
), hourly AS (
  SELECT city_id, ingest_ts, date_from, date_to, payload, i,
         strptime(j.hourly.time[i], '%Y-%m-%dT%H:%M') AS observed_ts_utc,
         CAST(strptime(j.hourly.time[i], '%Y-%m-%dT%H:%M') AS DATE) AS observed_date,
         j.hourly.temperature_2m[i] AS temperature_c,
         j.hourly.relative_humidity_2m[i] AS humidity_pct,
         j.hourly.precipitation[i] AS precipitation_mm
  FROM positions
  WHERE j.hourly.time[i] IS NOT NULL
)
SELECT h.city_id, c.city_name, c.country, c.timezone, h.observed_ts_utc,
       timezone(c.timezone, h.observed_ts_utc) AS ts_local, h.observed_date,
       h.temperature_c, h.humidity_pct, h.precipitation_mm
FROM hourly h JOIN dim_city c USING (city_id)
