-- Per airline: Brazilian flights, their versions, flights whose status changed between versions, and the changes.
WITH usable AS (
    SELECT DISTINCT registro_id, upper(trim(sigla_icao_empresa_aerea)) AS airline_code, trim(numero_voo) AS flight_no,
           partida_prevista, registrado_em, upper(trim(situacao_voo)) AS status
    FROM flights_br
    WHERE partida_prevista IS NOT NULL AND length(trim(numero_voo)) > 0
),
ordered AS (
    SELECT *, lag(status) OVER w AS prev, row_number() OVER w AS version_no
    FROM usable
    WINDOW w AS (PARTITION BY airline_code, flight_no, partida_prevista ORDER BY registrado_em, registro_id)
),
per_flight AS (
    SELECT airline_code, flight_no, partida_prevista, count(*) AS versions,
           count(*) FILTER (WHERE version_no > 1 AND status IS DISTINCT FROM prev) AS changes
    FROM ordered
    GROUP BY airline_code, flight_no, partida_prevista
)
SELECT airline_code, count(*) AS flights, sum(versions) AS versions,
       count(*) FILTER (WHERE changes > 0) AS flights_changed, CAST(sum(changes) AS BIGINT) AS status_changes
FROM per_flight
GROUP BY airline_code
