-- Ride spend, trips, distance and riders per group and month.
SELECT comp, upper(grup) AS agrupamento, count(DISTINCT id_viagem) AS viagens,
    CAST(sum(valor_transacao_brl_com_tributos) AS DECIMAL(28,6)) AS valor,
    sum(CAST(km AS DOUBLE)) AS km_total, count(DISTINCT id_funcionario) AS funcionarios
FROM (SELECT DISTINCT * FROM trip) GROUP BY 1, 2
