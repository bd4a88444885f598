WITH recent AS (
  SELECT icao24, callsign, origin_country, baro_altitude, velocity, on_ground, last_contact,
         row_number() OVER (ORDER BY last_contact DESC, icao24 ASC NULLS LAST, callsign ASC NULLS LAST,
                            origin_country ASC NULLS LAST, baro_altitude ASC NULLS LAST, velocity ASC NULLS LAST,
                            on_ground ASC NULLS LAST) AS rk
  FROM flight_history
  WHERE last_contact IS NOT NULL
  ORDER BY last_contact DESC, icao24 ASC NULLS LAST, callsign ASC NULLS LAST, origin_country ASC NULLS LAST,
           baro_altitude ASC NULLS LAST, velocity ASC NULLS LAST, on_ground ASC NULLS LAST
  LIMIT 10
)
SELECT icao24,
       CASE WHEN callsign IS NULL OR callsign = '' THEN '-' ELSE callsign END AS callsign,
       origin_country,
       CASE WHEN baro_altitude IS NULL OR baro_altitude = 0 OR NOT isfinite(baro_altitude) THEN '-'
            ELSE CAST(CAST(floor(baro_altitude) + CASE WHEN baro_altitude - floor(baro_altitude) >= 0.5 THEN 1 ELSE 0 END
                      AS BIGINT) AS VARCHAR) || ' m' END AS altitude,
       CASE WHEN velocity IS NULL OR velocity = 0 OR NOT isfinite(velocity) THEN '-'
            ELSE CAST(CAST(floor(velocity) + CASE WHEN velocity - floor(velocity) >= 0.5 THEN 1 ELSE 0 END
                      AS BIGINT) AS VARCHAR) || ' m/s' END AS speed,
       CASE WHEN on_ground = true THEN 'Yerde' ELSE 'Havada' END AS status,
       CASE WHEN last_contact <> 0 THEN strftime(make_timestamp(last_contact * 1000000), '%H:%M:%S') END AS time
FROM recent
ORDER BY rk
