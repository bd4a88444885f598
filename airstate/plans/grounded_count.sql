SELECT CAST(count(*) FILTER (WHERE on_ground = true) AS BIGINT) AS grounded_flights FROM flight_history
