-- Stored pollutant rows with their city name; unknown cities drop.
SELECT a.city_id, c.city_name, a.date, a.parameter, a.value, a.unit
FROM air_quality a JOIN dim_city c USING (city_id)
