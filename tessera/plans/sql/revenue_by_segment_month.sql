-- Gross and net revenue per accounting month and coarse segment, trailing 24 months to 202412.
WITH o AS (
    SELECT r.scompetencia, r.bruto, r.liquido, CASE WHEN regexp_full_match(trim(r.codcontrato), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(r.codcontrato), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS n, coalesce(ct.nome, '*') AS k
    FROM revenue_line r LEFT JOIN code_table ct ON ct.chave = r.classecontrato
    WHERE r.scompetencia BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
)
SELECT CAST(year(scompetencia) * 100 + month(scompetencia) AS INTEGER) AS competencia, CASE
        WHEN (n BETWEEN 25100 AND 25106 OR n BETWEEN 25108 AND 25111 OR n IN (25113, 25114) OR n BETWEEN 21180 AND 21182 OR n = 21570) THEN 'Colaborador'
        WHEN k = 'Contratos de Custo Operacional' AND n BETWEEN 6200 AND 7999 THEN 'SOU'
        WHEN k = 'Contratos de Custo Operacional' THEN 'Custo Operacional'
        WHEN k = 'Contratos Patrocinados' AND n IN (3212, 3213, 6103, 4210) THEN 'Custo Operacional'
        WHEN k IN ('Contratos Patrocinados', 'Contratos Coletivos', 'Contratos Individuais', 'Contratos de Intercâmbio Pré-Pagamento') THEN 'Pré Pagamento'
        WHEN k = 'Contratos de Intercâmbio em Custo' THEN 'Intercâmbio'
        ELSE 'Contrato Não Identificado'
    END AS tipo_empresa,
    count(*) AS pedidos, CAST(sum(bruto) AS DECIMAL(28,6)) AS bruto, CAST(sum(liquido) AS DECIMAL(28,6)) AS liquido
FROM o GROUP BY 1, 2
