-- Named daily pollutant means with lower-cased codes.
SELECT a.city_id, c.city_name, a.date, lower(a.parameter) AS parameter, a.value, a.unit
FROM air_quality a JOIN dim_city c USING (city_id)
