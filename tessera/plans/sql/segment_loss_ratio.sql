-- Claim cost over net revenue per coarse segment and accounting month.
WITH l AS (SELECT DISTINCT chave, scompetencia, codigocontrato, classecontrato, total FROM claim_line WHERE scompetencia IS NOT NULL),
c AS (
    SELECT CAST(year(scompetencia) * 100 + month(scompetencia) AS INTEGER) AS competencia,
        CASE
        WHEN (n BETWEEN 25100 AND 25106 OR n BETWEEN 25108 AND 25111 OR n IN (25113, 25114) OR n BETWEEN 21180 AND 21182 OR n = 21570 OR n = 4210) THEN 'Colaborador'
        WHEN k = 'Contratos de Custo Operacional' AND n BETWEEN 6200 AND 7999 THEN 'SOU'
        WHEN k = 'Contratos de Custo Operacional' THEN 'Custo Operacional'
        WHEN k = 'Contratos Patrocinados' AND n IN (3212, 3213, 6103, 4210) THEN 'Custo Operacional'
        WHEN k IN ('Contratos Patrocinados', 'Contratos Coletivos', 'Contratos Individuais', 'Contratos de Intercâmbio Pré-Pagamento') THEN 'Pré Pagamento'
        WHEN k = 'Contratos de Intercâmbio em Custo' THEN 'Intercâmbio'
        ELSE 'Contrato Não Identificado'
    END AS tipo_empresa, total
    FROM (SELECT l.*, CASE WHEN regexp_full_match(trim(l.codigocontrato), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(l.codigocontrato), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS n, ct.nome AS k
          FROM l LEFT JOIN code_table ct ON ct.chave = l.classecontrato)
),
r AS (
    SELECT CAST(year(scompetencia) * 100 + month(scompetencia) AS INTEGER) AS competencia,
        CASE
        WHEN (n BETWEEN 25100 AND 25106 OR n BETWEEN 25108 AND 25111 OR n IN (25113, 25114) OR n BETWEEN 21180 AND 21182 OR n = 21570) THEN 'Colaborador'
        WHEN k = 'Contratos de Custo Operacional' AND n BETWEEN 6200 AND 7999 THEN 'SOU'
        WHEN k = 'Contratos de Custo Operacional' THEN 'Custo Operacional'
        WHEN k = 'Contratos Patrocinados' AND n IN (3212, 3213, 6103, 4210) THEN 'Custo Operacional'
        WHEN k IN ('Contratos Patrocinados', 'Contratos Coletivos', 'Contratos Individuais', 'Contratos de Intercâmbio Pré-Pagamento') THEN 'Pré Pagamento'
        WHEN k = 'Contratos de Intercâmbio em Custo' THEN 'Intercâmbio'
        ELSE 'Contrato Não Identificado'
    END AS tipo_empresa, liquido
    FROM (SELECT o.scompetencia, o.liquido, CASE WHEN regexp_full_match(trim(o.codcontrato), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(o.codcontrato), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS n, coalesce(ct.nome, '*') AS k
          FROM revenue_line o LEFT JOIN code_table ct ON ct.chave = o.classecontrato
          WHERE o.scompetencia IS NOT NULL)
),
cs AS (SELECT competencia, tipo_empresa, sum(total) AS custo FROM c GROUP BY 1, 2),
rs AS (SELECT competencia, tipo_empresa, sum(liquido) AS receita FROM r GROUP BY 1, 2)
SELECT coalesce(cs.competencia, rs.competencia) AS competencia, coalesce(cs.tipo_empresa, rs.tipo_empresa) AS tipo_empresa,
    CAST(coalesce(cs.custo, 0) AS DECIMAL(28,6)) AS custo, CAST(coalesce(rs.receita, 0) AS DECIMAL(28,6)) AS receita,
    CASE WHEN coalesce(rs.receita, 0) <> 0 THEN CAST(coalesce(cs.custo, 0) AS DOUBLE) / CAST(rs.receita AS DOUBLE) END AS sinistralidade
FROM cs FULL JOIN rs ON cs.competencia = rs.competencia AND cs.tipo_empresa = rs.tipo_empresa
