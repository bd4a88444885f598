WITH top AS (
  SELECT origin_country AS country, CAST(count(*) AS BIGINT) AS count
  FROM flight_history
  WHERE origin_country IS NOT NULL
  GROUP BY origin_country
  ORDER BY count DESC, country ASC
  LIMIT 10
)
SELECT coalesce(list(country ORDER BY count DESC, country ASC), []::VARCHAR[]) AS labels,
       coalesce(list(count ORDER BY count DESC, country ASC), []::BIGINT[]) AS counts
FROM top
