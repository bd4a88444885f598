SELECT
  CAST(count(*) AS BIGINT) AS total_flights,
  CAST(count(*) FILTER (WHERE last_contact >= CAST(floor(epoch(now())) AS BIGINT) - 300) AS BIGINT) AS active_flights,
  CAST(count(*) FILTER (WHERE on_ground = false) AS BIGINT) AS airborne_flights,
  CAST(count(*) FILTER (WHERE on_ground = true) AS BIGINT) AS grounded_flights
FROM flight_history
