-- Two-leg connections per (origin, via, destination): the second flight leaves 45 minutes to 4 hours after the first is due.
WITH b_usable AS (
    SELECT *, upper(trim(sigla_icao_empresa_aerea)) AS airline_code, trim(numero_voo) AS flight_no
    FROM flights_br
    WHERE partida_prevista IS NOT NULL AND length(trim(numero_voo)) > 0
),
b_cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY airline_code, flight_no, partida_prevista
                                     ORDER BY registrado_em DESC, registro_id DESC) AS rn
        FROM b_usable
    )
    WHERE rn = 1
),
legs AS (
    SELECT row_number() OVER () AS id, upper(trim(sigla_icao_aeroporto_origem)) AS o,
           upper(trim(sigla_icao_aeroporto_destino)) AS d, partida_prevista AS dep, chegada_prevista AS arr
    FROM b_cur
    WHERE (upper(situacao_voo) <> 'CANCELADO' OR situacao_voo IS NULL) AND sigla_icao_aeroporto_destino IS NOT NULL
      AND partida_prevista IS NOT NULL AND chegada_prevista IS NOT NULL
)
SELECT a.o AS origin, a.d AS via, b.d AS destination, count(*) AS connections
FROM legs a JOIN legs b
  ON b.o = a.d AND a.o <> b.d AND a.id <> b.id
 AND b.dep BETWEEN a.arr + INTERVAL 45 MINUTE AND a.arr + INTERVAL 240 MINUTE
GROUP BY a.o, a.d, b.d
