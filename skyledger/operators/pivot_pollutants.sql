-- One wide row per city and date with the largest value per lower-cased code.
SELECT a.city_id, a.date,
       max(CASE WHEN lower(a.parameter) = 'pm25' THEN a.value END) AS pm25,
       max(CASE WHEN lower(a.parameter) = 'pm10' THEN a.value END) AS pm10,
       max(CASE WHEN lower(a.parameter) = 'o3' THEN a.value END) AS o3,
       max(CASE WHEN lower(a.parameter) = 'no2' THEN a.value END) AS no2
FROM air_quality a JOIN dim_city c USING (city_id)
GROUP BY 1, 2
