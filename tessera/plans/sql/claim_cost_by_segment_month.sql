-- Paid cost per file month and detailed segment (claims variant) of the line itself.
WITH l AS (SELECT DISTINCT chave, file_month, codigocontrato, classecontrato, total, glosado FROM claim_line),
s AS (
    SELECT file_month, total, glosado, CASE
        WHEN (n BETWEEN 25100 AND 25106 OR n BETWEEN 25108 AND 25111 OR n IN (25113, 25114) OR n BETWEEN 21180 AND 21182 OR n = 21570) THEN 'Colaborador'
        WHEN k = 'Contratos de Custo Operacional' AND n BETWEEN 6200 AND 7699 THEN 'SOU Pré'
        WHEN k = 'Contratos de Custo Operacional' AND n BETWEEN 7700 AND 7999 THEN 'SOU CO'
        WHEN k = 'Contratos de Custo Operacional' THEN 'Custo Operacional PJ'
        WHEN k = 'Contratos Patrocinados' AND n IN (3212, 3213, 4210) THEN 'Custo Operacional PJ'
        WHEN k = 'Contratos Patrocinados' AND n = 6103 THEN 'Custo Operacional PF'
        WHEN k IN ('Contratos Patrocinados', 'Contratos Coletivos') THEN 'Pré Pagamento PJ'
        WHEN k = 'Contratos Individuais' THEN 'Pré Pagamento PF'
        WHEN k = 'Contratos de Intercâmbio Pré-Pagamento' THEN 'Pré Pagamento Unimed Fora'
        WHEN k = 'Contratos de Intercâmbio em Custo' THEN 'Intercâmbio'
        ELSE 'Contrato Não Identificado'
    END AS tipo_empresa_detalhado
    FROM (SELECT l.*, CASE WHEN regexp_full_match(trim(l.codigocontrato), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(l.codigocontrato), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS n, ct.nome AS k
          FROM l LEFT JOIN code_table ct ON ct.chave = l.classecontrato)
)
SELECT file_month, tipo_empresa_detalhado, count(*) AS linhas,
    CAST(sum(total) AS DECIMAL(28,6)) AS custo, CAST(sum(glosado) AS DECIMAL(28,6)) AS glosado
FROM s GROUP BY file_month, tipo_empresa_detalhado
