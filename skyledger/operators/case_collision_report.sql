-- City days where distinct stored codes share one lower case, with the value the mart keeps.
SELECT a.city_id, a.date, lower(a.parameter) AS parameter,
       count(DISTINCT a.parameter) AS n_codes, max(a.value) AS kept_value
FROM air_quality a JOIN dim_city c USING (city_id)
GROUP BY 1, 2, 3
HAVING count(DISTINCT a.parameter) > 1
