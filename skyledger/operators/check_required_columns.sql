-- NULL counts of the required columns of each base table and the city batch.
SELECT 'dim_city' AS table_name, 'city_id' AS column_name, count(*) FILTER (WHERE city_id IS NULL) AS n_null FROM dim_city
UNION ALL SELECT 'dim_city', 'city_name', count(*) FILTER (WHERE city_name IS NULL) FROM dim_city
UNION ALL SELECT 'dim_city', 'country', count(*) FILTER (WHERE country IS NULL) FROM dim_city
UNION ALL SELECT 'dim_city', 'lat', count(*) FILTER (WHERE lat IS NULL) FROM dim_city
UNION ALL SELECT 'dim_city', 'lon', count(*) FILTER (WHERE lon IS NULL) FROM dim_city
UNION ALL SELECT 'dim_city', 'timezone', count(*) FILTER (WHERE timezone IS NULL) FROM dim_city
UNION ALL SELECT 'dim_city', 'active', count(*) FILTER (WHERE active IS NULL) FROM dim_city
UNION ALL SELECT 'weather_raw', 'city_id', count(*) FILTER (WHERE city_id IS NULL) FROM weather_raw
UNION ALL SELECT 'weather_raw', 'date_from', count(*) FILTER (WHERE date_from IS NULL) FROM weather_raw
UNION ALL SELECT 'weather_raw', 'date_to', count(*) FILTER (WHERE date_to IS NULL) FROM weather_raw
UNION ALL SELECT 'weather_raw', 'payload', count(*) FILTER (WHERE payload IS NULL) FROM weather_raw
UNION ALL SELECT 'air_quality', 'city_id', count(*) FILTER (WHERE city_id IS NULL) FROM air_quality
UNION ALL SELECT 'air_quality', 'date', count(*) FILTER (WHERE date IS NULL) FROM air_quality
UNION ALL SELECT 'air_quality', 'parameter', count(*) FILTER (WHERE parameter IS NULL) FROM air_quality
UNION ALL SELECT 'air_quality', 'source', count(*) FILTER (WHERE source IS NULL) FROM air_quality
UNION ALL SELECT 'city_batch', 'city_name', count(*) FILTER (WHERE city_name IS NULL) FROM city_batch
UNION ALL SELECT 'city_batch', 'country', count(*) FILTER (WHERE country IS NULL) FROM city_batch
UNION ALL SELECT 'city_batch', 'lat', count(*) FILTER (WHERE lat IS NULL) FROM city_batch
UNION ALL SELECT 'city_batch', 'lon', count(*) FILTER (WHERE lon IS NULL) FROM city_batch
