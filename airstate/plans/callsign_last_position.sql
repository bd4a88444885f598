WITH cleaned AS (
  SELECT regexp_replace(callsign, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS callsign,
         icao24, time_position, last_contact, latitude, longitude
  FROM flight_history
), candidates AS (
  SELECT * FROM cleaned
  WHERE callsign IS NOT NULL AND callsign <> '' AND time_position IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY callsign ORDER BY time_position DESC, last_contact DESC NULLS LAST,
                               icao24 ASC NULLS LAST, latitude ASC, longitude ASC) AS rn
  FROM candidates
)
SELECT callsign, icao24, time_position, latitude, longitude FROM ranked WHERE rn = 1
