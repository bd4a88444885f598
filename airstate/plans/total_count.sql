-- Every stored row counts, repeats and all-NULL rows included.
SELECT CAST(count(*) AS BIGINT) AS total_flights FROM flight_history
