-- Lowest and highest temperature per city and local date over the latest payloads only.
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
)
SELECT city_id, observed_date AS date, min(temperature_c) AS min_temp_c, max(temperature_c) AS max_temp_c
FROM kept GROUP BY 1, 2
