WITH positions AS (
    SELECT DISTINCT icao24, time_position, longitude, latitude
    FROM flight_history
    WHERE icao24 IS NOT NULL
      AND time_position IS NOT NULL
      AND longitude >= -180 AND longitude < 180
      AND latitude BETWEEN -85.05 AND 85.05
),
levels AS (SELECT unnest(range(0, 11)) AS zoom)
SELECT
    CAST(zoom AS INTEGER) AS zoom,
    CAST(floor(pow(2, zoom) * (longitude + 180) / 360) AS INTEGER) AS x,
    CAST(floor(pow(2, zoom) * (1 - asinh(tan(radians(latitude))) / pi()) / 2) AS INTEGER) AS y,
    count(*) AS positions,
    count(DISTINCT icao24) AS aircraft
FROM positions, levels
GROUP BY ALL
