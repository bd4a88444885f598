SELECT icao24, callsign, origin_country, baro_altitude, velocity, on_ground, last_contact,
       CASE WHEN last_contact <> 0 THEN strftime(make_timestamp(last_contact * 1000000), '%H:%M:%S') END
         AS last_contact_readable
FROM flight_history
WHERE last_contact IS NOT NULL
ORDER BY last_contact DESC, icao24 ASC NULLS LAST, callsign ASC NULLS LAST, origin_country ASC NULLS LAST,
         baro_altitude ASC NULLS LAST, velocity ASC NULLS LAST, on_ground ASC NULLS LAST
LIMIT 10
