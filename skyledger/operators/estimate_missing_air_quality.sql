-- Missing pollutant days of each city, from all pairs of cities at most 300 km apart.
WITH cells AS (
  SELECT a.city_id, a.date, lower(a.parameter) AS parameter, max(a.value) AS value
  FROM air_quality a JOIN dim_city USING (city_id)
  WHERE lower(a.parameter) IN ('pm25', 'pm10', 'o3', 'no2') AND a.value IS NOT NULL
  GROUP BY ALL
), spans AS (
  SELECT city_id, parameter, min(date) AS first_date, max(date) AS last_date FROM cells GROUP BY ALL
), days AS (
  SELECT city_id, parameter, CAST(unnest(generate_series(first_date, last_date, INTERVAL 1 DAY)) AS DATE) AS date FROM spans
), gaps AS (
  SELECT * FROM days ANTI JOIN cells USING (city_id, parameter, date)
), pairs AS (
  SELECT a.city_id, b.city_id AS other_id,
         2 * 6371 * asin(least(1, sqrt(sin(radians(CAST(b.lat AS DOUBLE) - CAST(a.lat AS DOUBLE)) / 2) ** 2
           + cos(radians(CAST(a.lat AS DOUBLE))) * cos(radians(CAST(b.lat AS DOUBLE)))
           * sin(radians(CAST(b.lon AS DOUBLE) - CAST(a.lon AS DOUBLE)) / 2) ** 2))) AS km
  FROM dim_city a JOIN dim_city b ON a.city_id <> b.city_id
)
SELECT g.city_id, g.date, g.parameter, count(*) AS n_neighbours, min(km) AS nearest_km,
       sum(CAST(value AS DOUBLE) / greatest(km, 1) ** 2) / sum(1 / greatest(km, 1) ** 2) AS estimate
FROM gaps g JOIN pairs p ON p.city_id = g.city_id AND p.km <= 300
JOIN cells c ON c.city_id = p.other_id AND c.date = g.date AND c.parameter = g.parameter
GROUP BY g.city_id, g.date, g.parameter
