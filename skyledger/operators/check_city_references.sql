-- City ids missing from the dimension, per table, with their row counts.
SELECT 'weather_raw' AS table_name, city_id, count(*) AS n_rows FROM weather_raw
WHERE city_id NOT IN (SELECT city_id FROM dim_city) GROUP BY city_id
UNION ALL SELECT 'air_quality', city_id, count(*) FROM air_quality
WHERE city_id NOT IN (SELECT city_id FROM dim_city) GROUP BY city_id
UNION ALL SELECT 'weather_response', city_id, count(*) FROM weather_response
WHERE city_id NOT IN (SELECT city_id FROM dim_city) GROUP BY city_id
UNION ALL SELECT 'aq_response', city_id, count(*) FROM aq_response
WHERE city_id NOT IN (SELECT city_id FROM dim_city) GROUP BY city_id
