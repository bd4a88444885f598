SELECT format('{:,}', count(*)) AS total_flights,
       format('{:,}', count(*) FILTER (WHERE last_contact >= CAST(floor(epoch(now())) AS BIGINT) - 300)) AS active_flights,
       format('{:,}', count(*) FILTER (WHERE on_ground = false)) AS airborne_flights,
       format('{:,}', count(*) FILTER (WHERE on_ground = true)) AS grounded_flights
FROM flight_history
