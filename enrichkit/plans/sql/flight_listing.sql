-- Every stored Mexican flight record, thirteen columns in fixed order.
SELECT sigla_icao_empresa_aerea, empresa_aerea, numero_voo, sigla_icao_aeroporto_origem,
       desc_aeroporto_origem, partida_prevista, partida_real, sigla_icao_aeroporto_destino,
       desc_aeroporto_destino, chegada_prevista, chegada_real, situacao_voo, justificativa
FROM flights_mx
