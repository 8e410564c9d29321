-- The ten providers with the highest paid cost per file month.
WITH l AS (SELECT DISTINCT chave, file_month, credenciado, total FROM claim_line),
p AS (SELECT file_month, credenciado, sum(total) AS custo FROM l GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY file_month ORDER BY custo DESC, credenciado ASC NULLS LAST) AS posicao FROM p)
SELECT file_month, CAST(posicao AS INTEGER) AS posicao, credenciado, CAST(custo AS DECIMAL(28,6)) AS custo
FROM r WHERE posicao <= 10
