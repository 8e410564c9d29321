-- Enrolment spans exploded into covered months 202301..202412, distinct.
WITH months AS (
    SELECT CAST((i // 12) * 100 + i % 12 + 1 AS INTEGER) AS m FROM range(2023 * 12, 2025 * 12) t(i)
)
SELECT DISTINCT
    e.chavebeneficiarioplanosaude, e.numerocartao, e.contratantechave, e.tipo_empresa,
    months.m AS compreferencia
FROM enrolment e
JOIN months ON months.m BETWEEN e.inicio_comp AND e.fim_comp
