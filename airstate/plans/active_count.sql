-- Rows whose last contact is at most 300 s before now; no upper bound.
SELECT CAST(count(*) FILTER (WHERE last_contact >= CAST(floor(epoch(now())) AS BIGINT) - 300) AS BIGINT) AS active_flights
FROM flight_history
