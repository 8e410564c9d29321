-- Status of every cohort member-month, labelling every (cohort row, exam) pair.
WITH snapshot AS {cohort_snapshot},
card_cohort AS (
    SELECT DISTINCT chavebeneficiarioplanosaude, carteirinha, cpf, compreferencia FROM snapshot WHERE carteirinha IS NOT NULL
),
lo AS (
    SELECT carteirinha,
        CASE WHEN max(CASE WHEN compreferencia <> 202412 THEN 1 ELSE 0 END) = 1 THEN 0 ELSE 1 END AS lo
    FROM card_cohort GROUP BY carteirinha
),
ex AS (
    SELECT replace(replace(cpf_beneficiario, '.', ''), '-', '') AS cpf, data_realizacao
    FROM exam_claim WHERE data_realizacao IS NOT NULL
),
pairs AS (
    SELECT c.chavebeneficiarioplanosaude, c.carteirinha, c.compreferencia, l.lo,
        (12 * (c.compreferencia // 100) + c.compreferencia % 100)
          - (12 * year(x.data_realizacao) + month(x.data_realizacao)) AS gap
    FROM card_cohort c
    JOIN lo l ON l.carteirinha = c.carteirinha
    LEFT JOIN ex x ON x.cpf = c.cpf
),
labels AS (
    SELECT chavebeneficiarioplanosaude, carteirinha, compreferencia,
        max(CASE WHEN gap BETWEEN lo AND 24 THEN 1 ELSE 0 END) AS d,
        max(CASE WHEN gap BETWEEN 25 AND 30 THEN 1 ELSE 0 END) AS a
    FROM pairs GROUP BY chavebeneficiarioplanosaude, carteirinha, compreferencia
),
status AS (
    SELECT chavebeneficiarioplanosaude, carteirinha,
        CAST(d AS INTEGER) AS em_dia,
        CAST(CASE WHEN d = 0 AND a = 1 THEN 1 ELSE 0 END AS INTEGER) AS em_atraso,
        CAST(CASE WHEN d = 0 AND a = 0 THEN 1 ELSE 0 END AS INTEGER) AS sem_exames,
        compreferencia
    FROM labels
)
SELECT * FROM status
