-- The three declared base tables with their row counts.
SELECT 'core' AS layer, 'dim_city' AS table_name, count(*) AS n_rows FROM dim_city
UNION ALL SELECT 'raw', 'weather_hourly', count(*) FROM weather_raw
UNION ALL SELECT 'raw', 'air_quality', count(*) FROM air_quality
