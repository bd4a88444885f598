SELECT origin_country, icao24, CAST(count(*) AS BIGINT) AS observations,
       min(last_contact) AS first_contact, max(last_contact) AS last_contact
FROM flight_history
WHERE origin_country IS NOT NULL AND icao24 IS NOT NULL
GROUP BY origin_country, icao24
