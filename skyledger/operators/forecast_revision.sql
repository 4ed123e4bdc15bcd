-- City hours delivered by more than one distinct payload, with the temperature spread.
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
), per_payload AS (
  SELECT city_id, observed_ts_utc, min(temperature_c) AS lo, max(temperature_c) AS hi
  FROM hourly GROUP BY city_id, observed_ts_utc, ingest_ts, date_from, date_to, payload
)
SELECT city_id, observed_ts_utc, count(*) AS n_payloads, min(lo) AS min_temp_c, max(hi) AS max_temp_c,
       max(hi) - min(lo) AS temp_spread_c
FROM per_payload GROUP BY 1, 2 HAVING count(*) > 1
