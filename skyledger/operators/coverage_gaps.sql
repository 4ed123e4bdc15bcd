-- City days inside each active city's stored span that miss weather hours or pollutant rows.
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
), w_days AS (
  SELECT DISTINCT city_id, observed_date AS date FROM hourly
), a_days AS (
  SELECT DISTINCT city_id, date FROM air_quality
), both_days AS (
  SELECT coalesce(w.city_id, a.city_id) AS city_id, coalesce(w.date, a.date) AS date,
         w.city_id IS NOT NULL AS has_weather, a.city_id IS NOT NULL AS has_air
  FROM w_days w FULL OUTER JOIN a_days a ON w.city_id = a.city_id AND w.date = a.date
), spans AS (
  SELECT city_id, min(date) AS lo, max(date) AS hi FROM both_days
  WHERE city_id IN (SELECT city_id FROM dim_city WHERE active) GROUP BY 1
), calendar AS (
  SELECT city_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM spans
)
SELECT c.city_id, c.date, coalesce(b.has_weather, false) AS has_weather, coalesce(b.has_air, false) AS has_air
FROM calendar c LEFT JOIN both_days b USING (city_id, date)
WHERE NOT coalesce(b.has_weather, false) OR NOT coalesce(b.has_air, false)
