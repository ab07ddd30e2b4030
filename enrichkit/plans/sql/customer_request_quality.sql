-- Customer requests breaking each basic validity rule; a request may break several.
WITH r AS (
    SELECT *,
           CASE WHEN length(regexp_replace(cep, '[^0-9]', '', 'g')) = 8 THEN regexp_replace(cep, '[^0-9]', '', 'g') END AS cep_norm,
           (regexp_full_match(travel_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(travel_day, '%Y-%m-%d') IS NOT NULL) AS travel_ok,
           (regexp_full_match(range_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(range_start, '%Y-%m-%d') IS NOT NULL) AS start_ok,
           (regexp_full_match(range_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(range_end, '%Y-%m-%d') IS NOT NULL) AS end_ok
    FROM customer_requests
)
SELECT 'null_cep' AS rule, count(*) FILTER (WHERE cep IS NULL) AS rows FROM r
UNION ALL SELECT 'invalid_cep', count(*) FILTER (WHERE cep IS NOT NULL AND cep_norm IS NULL) FROM r
UNION ALL SELECT 'null_coordinates', count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) FROM r
UNION ALL SELECT 'bad_travel_day', count(*) FILTER (WHERE travel_day IS NULL OR NOT coalesce(travel_ok, false)) FROM r
UNION ALL SELECT 'inverted_range', count(*) FILTER (
    WHERE coalesce(start_ok, false) AND coalesce(end_ok, false)
      AND CAST(range_end AS DATE) < CAST(range_start AS DATE)) FROM r
UNION ALL SELECT 'odd_country', count(*) FILTER (WHERE country IS NULL OR country NOT IN ('BR', 'MX')) FROM r
