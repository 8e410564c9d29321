-- Coarse segment of each contract, contracts variant.
SELECT chavecontrato, CASE
        WHEN (n BETWEEN 25100 AND 25106 OR n BETWEEN 25108 AND 25111 OR n IN (25113, 25114) OR n BETWEEN 21180 AND 21182 OR n = 21570) THEN 'Colaborador'
        WHEN k = 'Contratos de Custo Operacional' AND n BETWEEN 6200 AND 7999 THEN 'SOU'
        WHEN k = 'Contratos de Custo Operacional' AND n BETWEEN 60000 AND 79999 THEN 'SOU'
        WHEN k = 'Contratos de Custo Operacional' THEN 'Custo Operacional'
        WHEN k = 'Contratos Patrocinados' AND n IN (3212, 3213, 6103, 4210) THEN 'Custo Operacional'
        WHEN k IN ('Contratos Patrocinados', 'Contratos Coletivos', 'Contratos Individuais', 'Contratos de Intercâmbio Pré-Pagamento') THEN 'Pré Pagamento'
        WHEN k = 'Contratos de Intercâmbio em Custo' THEN 'Intercâmbio'
        ELSE 'Contrato Não Identificado'
    END AS tipo_empresa
FROM (SELECT c.chavecontrato, CASE WHEN regexp_full_match(trim(c.codcontrato), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(c.codcontrato), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS n, ct.nome AS k
      FROM contract c LEFT JOIN code_table ct ON ct.chave = c.classecontratochave)
