SELECT origin_country AS country, CAST(count(*) AS BIGINT) AS count
FROM flight_history
WHERE origin_country IS NOT NULL
GROUP BY origin_country
