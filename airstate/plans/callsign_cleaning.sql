-- White space: every Unicode white-space character plus U+001C to U+001F.
SELECT callsign, CAST(count(*) AS BIGINT) AS rows,
       CASE WHEN callsign IS NULL OR callsign = '' THEN 'YOK'
            ELSE regexp_replace(callsign, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS cleaned,
       CASE WHEN callsign IS NULL OR callsign = '' THEN '-' ELSE callsign END AS display
FROM flight_history
GROUP BY callsign
