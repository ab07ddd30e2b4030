-- Disrupted Brazilian records from SBGR to MMMX scheduled between the two bounds.
SELECT sigla_icao_empresa_aerea, empresa_aerea, numero_voo, sigla_icao_aeroporto_origem,
       desc_aeroporto_origem, partida_prevista, partida_real, sigla_icao_aeroporto_destino,
       desc_aeroporto_destino, chegada_prevista, chegada_real, situacao_voo, justificativa
FROM flights_br
WHERE (upper(situacao_voo) = 'CANCELADO'
       OR partida_real > partida_prevista + INTERVAL 2 HOUR
       OR chegada_real > chegada_prevista + INTERVAL 2 HOUR)
  AND partida_prevista BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-01-31 00:00:00'
  AND sigla_icao_aeroporto_origem ILIKE 'SBGR' ESCAPE '\'
  AND sigla_icao_aeroporto_destino ILIKE 'MMMX' ESCAPE '\'
