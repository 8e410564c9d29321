-- Status counts per primary-care clinic and month.
WITH snapshot AS {cohort_snapshot},
reg AS (
    SELECT NULLIF(replace(replace(benf_cpf, '.', ''), '-', ''), '') AS cpf, *
    FROM care_registry
),
top_card AS (
    SELECT r.cpf, r.benf_status FROM reg r
    WHERE r.benf_carteirinha = (SELECT max(r2.benf_carteirinha) FROM care_registry r2 WHERE r2.codigo_paciente = r.codigo_paciente)
      AND r.cpf IS NOT NULL
),
care AS (
    SELECT DISTINCT
        s.chavebeneficiarioplanosaude, s.carteirinha, s.cpf, s.compreferencia, s.grupoempresa_mv,
        CASE WHEN s.grupoempresa_mv <> 'PRODUTO APS' AND NOT starts_with(replace(s.carteirinha, ' ', ''), '0014')
             THEN 'INTERCAMBIO' ELSE 'APS' END AS rede,
        coalesce(CAST(r.cd_prestador_referencia AS VARCHAR), '-1') AS cd_prestador_referencia,
        coalesce(r.medico_familia, 'NAO IDENTIFICADO') AS medico_familia,
        coalesce(r.ds_especialidade, 'NAO IDENTIFICADO') AS ds_especialidade,
        coalesce(CAST(r.cd_multi_empresa AS VARCHAR), '-1') AS cd_multi_empresa,
        coalesce(r.ds_multi_empresa, 'NAO IDENTIFICADO') AS ds_multi_empresa,
        coalesce(t.benf_status, 'NAO IDENTIFICADO') AS benf_status,
        make_date(CAST(s.compreferencia // 100 AS INTEGER), CAST(s.compreferencia % 100 AS INTEGER), 1) AS data_referencia
    FROM snapshot s
    LEFT JOIN reg r ON r.cpf = s.cpf
    LEFT JOIN top_card t ON t.cpf = s.cpf
),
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
),
clinics AS (
    SELECT DISTINCT chavebeneficiarioplanosaude, carteirinha, compreferencia, ds_multi_empresa FROM care
)
SELECT c.ds_multi_empresa, s.compreferencia,
    count(*) AS members,
    CAST(sum(s.em_dia) AS BIGINT) AS em_dia,
    CAST(sum(s.em_atraso) AS BIGINT) AS em_atraso,
    CAST(sum(s.sem_exames) AS BIGINT) AS sem_exames,
    CAST(sum(s.em_dia) AS DOUBLE) / count(*) AS pct_em_dia
FROM status s
JOIN clinics c ON c.chavebeneficiarioplanosaude = s.chavebeneficiarioplanosaude
  AND c.carteirinha = s.carteirinha AND c.compreferencia = s.compreferencia
GROUP BY c.ds_multi_empresa, s.compreferencia
