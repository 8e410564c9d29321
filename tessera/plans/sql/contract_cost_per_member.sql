-- Covered members, members using care and claim cost per contract and month of 202301..202412.
WITH cover AS (
    SELECT DISTINCT contratantechave AS c, compreferencia AS m, chavebeneficiarioplanosaude AS p FROM {enrolment_month_expand}
),
lines AS (
    SELECT DISTINCT ON (chave) contratante AS c, year(scompetencia) * 100 + month(scompetencia) AS m, dependente AS p, total
    FROM claim_line WHERE scompetencia IS NOT NULL
),
lives AS (SELECT c, m, count(*) AS vidas FROM cover GROUP BY 1, 2),
costs AS (
    SELECT l.c, l.m, sum(l.total) AS custo, count(DISTINCT cover.p) AS usuarios
    FROM lines l LEFT JOIN cover ON cover.c = l.c AND cover.m = l.m AND cover.p = l.p
    WHERE l.m BETWEEN 202301 AND 202412 GROUP BY 1, 2
)
SELECT coalesce(v.c, k.c) AS chavecontrato, CAST(coalesce(v.m, k.m) AS INTEGER) AS competencia, coalesce(vidas, 0) AS vidas,
    coalesce(usuarios, 0) AS usuarios, CAST(coalesce(custo, 0) AS DECIMAL(28, 6)) AS custo,
    CAST(coalesce(custo, 0) AS DOUBLE) / vidas AS custo_por_vida, CAST(coalesce(usuarios, 0) AS DOUBLE) / vidas AS taxa_uso
FROM lives v FULL JOIN costs k ON v.c = k.c AND v.m = k.m
