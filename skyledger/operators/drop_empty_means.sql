-- The daily batch: one row per response and pollutant with a valid mean.
WITH ok AS (
  SELECT city_id, day,
         json_transform(regexp_replace(body, '([\[,:]\s*)(-?NaN)', '\1"\2"', 'g'),
                        '{"hourly":{"pm2_5":["DOUBLE"],"pm10":["DOUBLE"],"ozone":["DOUBLE"],"nitrogen_dioxide":["DOUBLE"]}}').hourly AS h
  FROM aq_response WHERE status = 200
), series AS (
  SELECT city_id, day, 'pm2_5' AS field, 'pm25' AS parameter, coalesce(h.pm2_5, []::DOUBLE[]) AS readings FROM ok
  UNION ALL SELECT city_id, day, 'pm10', 'pm10', coalesce(h.pm10, []::DOUBLE[]) FROM ok
  UNION ALL SELECT city_id, day, 'ozone', 'o3', coalesce(h.ozone, []::DOUBLE[]) FROM ok
  UNION ALL SELECT city_id, day, 'nitrogen_dioxide', 'no2', coalesce(h.nitrogen_dioxide, []::DOUBLE[]) FROM ok
), valid AS (
  SELECT city_id, day, parameter, list_filter(readings, lambda x: x IS NOT NULL AND NOT isnan(x)) AS v FROM series
), micro AS (
  SELECT city_id, day, parameter, len(v) AS n,
         CAST(list_sum(list_transform(v, lambda x: CAST(x AS DECIMAL(18,6)))) * 1000000 AS HUGEINT) AS s
  FROM valid
), rounded AS (
  SELECT city_id, day AS date, parameter,
         CASE WHEN n > 0 THEN
           sign(s) * ((abs(s) // (1000 * n))
             + CASE WHEN 2 * (abs(s) % (1000 * n)) > 1000 * n
                      OR (2 * (abs(s) % (1000 * n)) = 1000 * n AND (abs(s) // (1000 * n)) % 2 = 1)
                    THEN 1 ELSE 0 END) / 1000.0
         END AS value
  FROM micro
)
SELECT city_id, date, parameter, value, 'µg/m³' AS unit FROM rounded WHERE value IS NOT NULL
