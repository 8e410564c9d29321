-- Claim cost over net revenue per contract and accounting month.
WITH l AS (SELECT DISTINCT chave, contratante, scompetencia, total FROM claim_line),
c AS (SELECT contratante AS chavecontrato, CAST(year(scompetencia) * 100 + month(scompetencia) AS INTEGER) AS competencia, sum(total) AS custo
      FROM l WHERE scompetencia IS NOT NULL GROUP BY 1, 2),
r AS (SELECT chavecontrato, CAST(year(scompetencia) * 100 + month(scompetencia) AS INTEGER) AS competencia, sum(liquido) AS receita
      FROM revenue_line WHERE scompetencia IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(c.chavecontrato, r.chavecontrato) AS chavecontrato, coalesce(c.competencia, r.competencia) AS competencia,
    CAST(coalesce(c.custo, 0) AS DECIMAL(28,6)) AS custo, CAST(coalesce(r.receita, 0) AS DECIMAL(28,6)) AS receita,
    CASE WHEN coalesce(r.receita, 0) <> 0 THEN CAST(coalesce(c.custo, 0) AS DOUBLE) / CAST(r.receita AS DOUBLE) END AS sinistralidade
FROM c FULL JOIN r ON c.chavecontrato = r.chavecontrato AND c.competencia = r.competencia
