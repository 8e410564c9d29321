-- Local request times shared by more than one distinct trip.
SELECT hora_solicitacao_local, count(DISTINCT id_viagem) AS qtd_viagens
FROM trip WHERE hora_solicitacao_local IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT id_viagem) > 1
