-- Key values that occur more than once.
SELECT 'dim_city' AS table_name, 'city_id' AS key_columns, CAST(city_id AS VARCHAR) AS key_value, count(*) AS n
FROM dim_city GROUP BY city_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_city', 'city_name,country', city_name || '|' || country, count(*)
FROM dim_city GROUP BY city_name, country HAVING count(*) > 1
UNION ALL
SELECT 'air_quality', 'city_id,date,parameter', CAST(city_id AS VARCHAR) || '|' || strftime(date, '%Y-%m-%d') || '|' || parameter, count(*)
FROM air_quality GROUP BY city_id, date, parameter HAVING count(*) > 1
UNION ALL
SELECT 'city_batch', 'city_name,country', city_name || '|' || country, count(*)
FROM city_batch GROUP BY city_name, country HAVING count(*) > 1
