-- Disrupted Mexican records from MMUN (any case, no trimming) to anywhere in February 2024.
SELECT sigla_icao_empresa_aerea, empresa_aerea, numero_voo, sigla_icao_aeroporto_origem,
       desc_aeroporto_origem, partida_prevista, partida_real, sigla_icao_aeroporto_destino,
       desc_aeroporto_destino, chegada_prevista, chegada_real, situacao_voo, justificativa
FROM flights_mx
WHERE (upper(situacao_voo) = 'CANCELADO'
       OR partida_real > partida_prevista + INTERVAL 2 HOUR
       OR chegada_real > chegada_prevista + INTERVAL 2 HOUR)
  AND partida_prevista BETWEEN TIMESTAMP '2024-02-01 00:00:00' AND TIMESTAMP '2024-02-29 23:59:59'
  AND sigla_icao_aeroporto_origem ILIKE 'mmun' ESCAPE '\'
  AND sigla_icao_aeroporto_destino ILIKE '%' ESCAPE '\'
