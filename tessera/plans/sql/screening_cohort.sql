-- Female plan members aged 50-69 at the end of 202412, enrolled that month.
WITH p AS (SELECT DATE '2024-12-31' AS d)
SELECT DISTINCT
    e.chavebeneficiarioplanosaude,
    CAST(202412 AS INTEGER) AS compreferencia,
    e.fim_comp,
    e.numerocartao AS carteirinha,
    e.beneficiario_ref,
    e.contratantechave
FROM enrolment e
JOIN member m ON m.chave = e.chavebeneficiarioplanosaude
CROSS JOIN p
WHERE e.classe_beneficiario = -1895935845
  AND e.inicio_comp <= 202412 AND e.fim_comp >= 202412
  AND m.sexo = 'FEMININO'
  AND m.dtnascimento IS NOT NULL
  AND year(p.d) - year(m.dtnascimento)
      - CASE WHEN month(p.d) < month(m.dtnascimento)
               OR (month(p.d) = month(m.dtnascimento) AND day(p.d) < day(m.dtnascimento))
             THEN 1 ELSE 0 END BETWEEN 50 AND 69
  AND (e.tipo_empresa NOT IN ('INTERCAMBIO', 'SOU') OR m.contrato_codigo = '7830')
