-- Runs of days above a pollutant limit. A day starts a run if the day before is not above the limit.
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
), high AS (
  SELECT city_id, date, 'pm25' AS parameter, pm25 AS v FROM wide WHERE pm25 > 15
  UNION ALL SELECT city_id, date, 'pm10', pm10 FROM wide WHERE pm10 > 45
  UNION ALL SELECT city_id, date, 'o3', o3 FROM wide WHERE o3 > 100
  UNION ALL SELECT city_id, date, 'no2', no2 FROM wide WHERE no2 > 25
), starts AS (
  SELECT city_id, parameter, date AS start_date FROM high h
  WHERE NOT EXISTS (FROM high p WHERE p.city_id = h.city_id AND p.parameter = h.parameter AND p.date = h.date - 1)
), runs AS (
  SELECT h.city_id, h.parameter, h.date, h.v, max(s.start_date) AS start_date
  FROM high h JOIN starts s ON s.city_id = h.city_id AND s.parameter = h.parameter AND s.start_date <= h.date
  GROUP BY ALL
), rain AS (
  SELECT city_id, observed_date AS date, sum(precipitation_mm) AS mm FROM kept GROUP BY ALL
)
SELECT r.city_id, r.parameter, r.start_date, max(r.date) AS end_date, count(*) AS n_days, max(r.v) AS peak_value,
       sum(rain.mm) AS precipitation_mm
FROM runs r LEFT JOIN rain USING (city_id, date) GROUP BY r.city_id, r.parameter, r.start_date
