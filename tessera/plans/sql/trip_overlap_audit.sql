-- Pairs of rides of one employee that overlap in time.
WITH r AS (
    SELECT DISTINCT id_funcionario, id_viagem,
        try_strptime(data_solicitacao_local || ' ' || hora_solicitacao_local, '%Y-%m-%d %H:%M:%S') AS s,
        try_strptime(data_chegada_local || ' ' || hora_chegada_local, '%Y-%m-%d %H:%M:%S') AS e
    FROM trip WHERE tipo_transacao = 'VIAGEM'
)
SELECT a.id_funcionario, a.id_viagem AS viagem_1, a.s AS inicio_1, b.id_viagem AS viagem_2, b.s AS inicio_2,
    date_diff('second', b.s, least(a.e, b.e)) AS segundos
FROM r a JOIN r b ON a.id_funcionario = b.id_funcionario AND a.id_viagem <> b.id_viagem
    AND (a.s < b.s OR (a.s = b.s AND a.id_viagem < b.id_viagem)) AND b.s < a.e AND a.s < b.e
WHERE a.s < a.e AND b.s < b.e
