-- Cost and raw line count per accounting month and contract code.
SELECT CAST(year(scompetencia) * 100 + month(scompetencia) AS INTEGER) AS competencia, codigocontrato, CAST(sum(total) AS DECIMAL(28,6)) AS custo, count(*) AS linhas
FROM claim_line WHERE scompetencia IS NOT NULL GROUP BY 1, 2
