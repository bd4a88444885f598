SELECT CASE WHEN baro_altitude / 0.3048 < 3000 THEN '0-3k ft'
            WHEN baro_altitude / 0.3048 < 10000 THEN '3k-10k ft'
            WHEN baro_altitude / 0.3048 < 20000 THEN '10k-20k ft'
            WHEN baro_altitude / 0.3048 < 30000 THEN '20k-30k ft'
            WHEN baro_altitude / 0.3048 < 40000 THEN '30k-40k ft'
            ELSE '40k+ ft' END AS range,
       CAST(count(*) AS BIGINT) AS count
FROM flight_history
WHERE on_ground = false AND baro_altitude IS NOT NULL AND isfinite(baro_altitude) AND baro_altitude >= 0
GROUP BY 1
ORDER BY 1
