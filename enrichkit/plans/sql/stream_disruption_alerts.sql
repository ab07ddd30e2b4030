-- One alert per Brazilian flight at its earliest-registered disrupted version.
WITH v AS (
  SELECT DISTINCT ON (registro_id) *, upper(trim(sigla_icao_empresa_aerea)) AS airline_code, trim(numero_voo) AS flight_no
  FROM flights_br
  WHERE partida_prevista IS NOT NULL AND length(trim(numero_voo)) > 0
),
d AS (
  SELECT *, row_number() OVER (PARTITION BY airline_code, flight_no, partida_prevista ORDER BY registrado_em, registro_id) AS rn
  FROM v
  WHERE upper(situacao_voo) = 'CANCELADO'
     OR partida_real > partida_prevista + INTERVAL 2 HOUR
     OR chegada_real > chegada_prevista + INTERVAL 2 HOUR
)
SELECT airline_code, flight_no AS numero_voo, partida_prevista, registro_id AS alert_registro_id,
       registrado_em AS first_disrupted_at,
       CASE WHEN upper(situacao_voo) = 'CANCELADO' THEN 'cancelled'
            WHEN partida_real > partida_prevista + INTERVAL 2 HOUR THEN 'late_departure'
            ELSE 'late_arrival' END AS kind
FROM d WHERE rn = 1
