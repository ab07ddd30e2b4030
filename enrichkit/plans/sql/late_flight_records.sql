-- Brazilian feed records registered more than 24 hours after scheduled arrival at UTC-3.
WITH v AS (SELECT DISTINCT ON (registro_id) * FROM flights_br WHERE chegada_prevista IS NOT NULL),
l AS (
  SELECT registro_id, upper(trim(sigla_icao_empresa_aerea)) AS airline_code, numero_voo, partida_prevista, registrado_em,
         (epoch_us(registrado_em) - (epoch_us(chegada_prevista) + 3 * 3600000000)) / 3600000000.0 AS lateness_hours
  FROM v
)
SELECT * FROM l WHERE lateness_hours > 24
