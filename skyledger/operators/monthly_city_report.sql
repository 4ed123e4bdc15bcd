-- Climate and air quality per city and month, over the latest payloads.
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
), latest AS (
  SELECT city_id, observed_ts_utc, max(ingest_ts) AS latest_ts FROM hourly GROUP BY 1, 2
), kept AS (
  SELECT DISTINCT h.city_id, h.observed_ts_utc, h.observed_date, h.temperature_c, h.humidity_pct, h.precipitation_mm,
         h.ingest_ts, h.date_from, h.date_to, h.payload, h.i
  FROM hourly h JOIN latest l
    ON h.city_id = l.city_id AND h.observed_ts_utc = l.observed_ts_utc AND h.ingest_ts IS NOT DISTINCT FROM l.latest_ts
), wide AS (
  SELECT a.city_id, a.date,
         max(a.value) FILTER (WHERE lower(a.parameter) = 'pm25') AS pm25,
         max(a.value) FILTER (WHERE lower(a.parameter) = 'pm10') AS pm10,
         max(a.value) FILTER (WHERE lower(a.parameter) = 'o3') AS o3,
         max(a.value) FILTER (WHERE lower(a.parameter) = 'no2') AS no2
  FROM air_quality a SEMI JOIN dim_city c USING (city_id) GROUP BY ALL
), wet AS (
  SELECT city_id, date_trunc('month', observed_date) AS month, count(*) AS wet_days
  FROM (SELECT city_id, observed_date FROM kept GROUP BY ALL HAVING sum(precipitation_mm) >= 1) GROUP BY ALL
), w AS (
  SELECT city_id, date_trunc('month', observed_date) AS month, count(DISTINCT observed_date) AS weather_days,
         CAST(sum(temperature_c) AS DOUBLE) / nullif(count(temperature_c), 0) AS avg_temp_c,
         min(temperature_c) AS min_temp_c, max(temperature_c) AS max_temp_c,
         CAST(sum(humidity_pct) AS DOUBLE) / nullif(count(humidity_pct), 0) AS avg_humidity_pct,
         sum(precipitation_mm) AS precipitation_mm
  FROM kept GROUP BY ALL
), a AS (
  SELECT city_id, date_trunc('month', date) AS month,
         count(*) FILTER (WHERE coalesce(pm25, pm10, o3, no2) IS NOT NULL) AS air_days,
         avg(pm25) AS pm25, avg(pm10) AS pm10, avg(o3) AS o3, avg(no2) AS no2
  FROM wide GROUP BY ALL
)
SELECT c.city_id, CAST(month AS DATE) AS month, c.city_name, c.country, coalesce(weather_days, 0) AS weather_days,
       avg_temp_c, min_temp_c, max_temp_c, avg_humidity_pct, precipitation_mm, coalesce(wet_days, 0) AS wet_days,
       coalesce(air_days, 0) AS air_days, pm25, pm10, o3, no2
FROM w FULL JOIN a USING (city_id, month) LEFT JOIN wet USING (city_id, month) JOIN dim_city c USING (city_id)
