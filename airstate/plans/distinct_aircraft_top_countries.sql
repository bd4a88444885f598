WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY icao24 ORDER BY last_contact DESC NULLS LAST, time_position DESC NULLS LAST,
             callsign ASC NULLS LAST, origin_country ASC NULLS LAST, longitude ASC NULLS LAST, latitude ASC NULLS LAST,
             baro_altitude ASC NULLS LAST, on_ground ASC NULLS LAST, velocity ASC NULLS LAST, heading ASC NULLS LAST,
             vertical_rate ASC NULLS LAST, geo_altitude ASC NULLS LAST, squawk ASC NULLS LAST, spi ASC NULLS LAST,
             position_source ASC NULLS LAST) AS rn
  FROM flight_history
  WHERE icao24 IS NOT NULL
)
SELECT origin_country AS country, CAST(count(*) AS BIGINT) AS count
FROM ranked
WHERE rn = 1 AND origin_country IS NOT NULL
GROUP BY origin_country
ORDER BY count DESC, country ASC
LIMIT 10
