-- Daily pollutants with the hours of the latest payload loaded by noon UTC of the same date.
WITH wide AS (
  SELECT a.city_id, a.date,
         max(a.value) FILTER (lower(parameter) = 'pm25') AS pm25, max(a.value) FILTER (lower(parameter) = 'pm10') AS pm10,
         max(a.value) FILTER (lower(parameter) = 'o3') AS o3, max(a.value) FILTER (lower(parameter) = 'no2') AS no2
  FROM air_quality a JOIN dim_city USING (city_id) GROUP BY a.city_id, a.date
), parsed AS (
  SELECT city_id, ingest_ts, json_transform(payload, '{"hourly":{"time":["VARCHAR"],"temperature_2m":["DECIMAL(18,6)"],"relative_humidity_2m":["DECIMAL(18,6)"],"precipitation":["DECIMAL(18,6)"],"wind_speed_10m":["DECIMAL(18,6)"]}}').hourly AS h
  FROM (SELECT DISTINCT ingest_ts, city_id, date_from, date_to, payload FROM weather_raw)
), hours AS (
  SELECT city_id, ingest_ts, h, unnest(generate_series(1, len(h.time))) AS i FROM parsed
), labelled AS (
  SELECT city_id, ingest_ts, CAST(left(h.time[i], 10) AS DATE) AS date, h.temperature_2m[i] AS t,
         h.relative_humidity_2m[i] AS rh, h.wind_speed_10m[i] AS wind, h.precipitation[i] AS rain
  FROM hours WHERE h.time[i] IS NOT NULL
), loads AS (
  SELECT w.city_id, w.date, max(l.ingest_ts) AS forecast_ts
  FROM wide w JOIN labelled l ON l.city_id = w.city_id AND l.date = w.date
    AND CAST(l.ingest_ts AS TIMESTAMP) <= CAST(w.date AS TIMESTAMP) + INTERVAL 12 HOUR
  GROUP BY w.city_id, w.date
), forecasts AS (
  SELECT f.city_id, f.date, f.forecast_ts, CAST(sum(t) AS DOUBLE) / count(t) AS avg_temp_c,
         CAST(sum(rh) AS DOUBLE) / count(rh) AS avg_humidity_pct, CAST(sum(wind) AS DOUBLE) / count(wind) AS avg_wind_kmh,
         sum(rain) AS precipitation_mm
  FROM loads f JOIN labelled l ON l.city_id = f.city_id AND l.date = f.date AND l.ingest_ts = f.forecast_ts
  GROUP BY f.city_id, f.date, f.forecast_ts
)
SELECT w.*, forecast_ts, avg_temp_c, avg_humidity_pct, avg_wind_kmh, precipitation_mm
FROM wide w LEFT JOIN forecasts f ON f.city_id = w.city_id AND f.date = w.date
