-- Each distinct stored pollutant code with its lower case, nothing trimmed.
SELECT DISTINCT parameter, lower(parameter) AS lowered FROM air_quality
