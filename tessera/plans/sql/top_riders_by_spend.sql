-- The five highest-spending riders per month.
WITH p AS (SELECT comp, id_funcionario, sum(valor_transacao_brl_com_tributos) AS valor, count(DISTINCT id_viagem) AS viagens
           FROM (SELECT DISTINCT * FROM trip) WHERE id_funcionario IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY comp ORDER BY valor DESC, id_funcionario) AS posicao FROM p)
SELECT comp, CAST(posicao AS INTEGER) AS posicao, id_funcionario, CAST(valor AS DECIMAL(28,6)) AS valor, viagens
FROM r WHERE posicao <= 5
