-- Stored Brazilian rows breaking each basic data-quality rule.
SELECT 'null_scheduled_departure' AS rule, count(*) FILTER (WHERE partida_prevista IS NULL) AS rows FROM flights_br
UNION ALL SELECT 'null_destination', count(*) FILTER (WHERE sigla_icao_aeroporto_destino IS NULL) FROM flights_br
UNION ALL SELECT 'odd_airport_code', count(*) FILTER (WHERE
    (sigla_icao_aeroporto_origem IS NOT NULL AND NOT regexp_full_match(sigla_icao_aeroporto_origem, '[A-Z]{4}'))
 OR (sigla_icao_aeroporto_destino IS NOT NULL AND NOT regexp_full_match(sigla_icao_aeroporto_destino, '[A-Z]{4}'))) FROM flights_br
UNION ALL SELECT 'odd_status', count(*) FILTER (WHERE situacao_voo IS NULL OR situacao_voo NOT IN ('REALIZADO', 'CANCELADO', 'NÃO INFORMADO')) FROM flights_br
UNION ALL SELECT 'arrival_before_departure', count(*) FILTER (WHERE chegada_real < partida_real) FROM flights_br
UNION ALL SELECT 'redelivered', count(*) - count(DISTINCT registro_id) FROM flights_br
