SELECT CASE WHEN velocity < 100 THEN '0-100 m/s'
            WHEN velocity < 200 THEN '100-200 m/s'
            WHEN velocity < 300 THEN '200-300 m/s'
            WHEN velocity < 400 THEN '300-400 m/s'
            ELSE '400+ m/s' END AS range,
       CAST(count(*) AS BIGINT) AS count
FROM flight_history
WHERE on_ground = false AND velocity IS NOT NULL AND isfinite(velocity) AND velocity >= 0
GROUP BY 1
ORDER BY 1
