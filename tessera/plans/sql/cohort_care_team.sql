-- Cohort history with family doctor, clinic, registry status and network.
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
)
SELECT * FROM care
