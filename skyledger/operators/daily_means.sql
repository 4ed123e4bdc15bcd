-- Mean temperature and humidity per city and local date.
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
SELECT city_id, observed_date AS date,
       CASE WHEN count(temperature_c) > 0 THEN CAST(sum(temperature_c) AS DOUBLE) / count(temperature_c) END AS avg_temp_c,
       CASE WHEN count(humidity_pct) > 0 THEN CAST(sum(humidity_pct) AS DOUBLE) / count(humidity_pct) END AS avg_humidity_pct
FROM hourly GROUP BY 1, 2
