-- Every usable Brazilian flight version with its validity interval.
WITH v AS (
  SELECT DISTINCT ON (registro_id) *, upper(trim(sigla_icao_empresa_aerea)) AS airline_code, trim(numero_voo) AS flight_no
  FROM flights_br
  WHERE partida_prevista IS NOT NULL AND length(trim(numero_voo)) > 0
)
SELECT airline_code, flight_no AS numero_voo, partida_prevista,
       CAST(row_number() OVER w AS INTEGER) AS version_no, registro_id, situacao_voo, partida_real, chegada_real,
       registrado_em AS valid_from, lead(registrado_em) OVER w AS valid_to,
       lead(registro_id) OVER w IS NULL AS is_current
FROM v
WINDOW w AS (PARTITION BY airline_code, flight_no, partida_prevista ORDER BY registrado_em, registro_id)
