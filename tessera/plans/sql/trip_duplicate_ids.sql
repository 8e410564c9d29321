-- Trip ids on more than one row.
WITH a AS (SELECT id_viagem, count(*) AS linhas, CAST(sum(valor_transacao_brl_com_tributos) AS DECIMAL(28,6)) AS valor_total
           FROM trip GROUP BY 1),
v AS (SELECT id_viagem, count(*) AS versoes FROM (SELECT DISTINCT * FROM trip) GROUP BY 1)
SELECT a.id_viagem, a.linhas, v.versoes, a.valor_total FROM a JOIN v ON v.id_viagem IS NOT DISTINCT FROM a.id_viagem
WHERE a.linhas > 1
