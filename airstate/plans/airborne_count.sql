SELECT CAST(count(*) FILTER (WHERE on_ground = false) AS BIGINT) AS airborne_flights FROM flight_history
