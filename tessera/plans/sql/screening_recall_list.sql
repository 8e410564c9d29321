-- Women of December 2024 without an up-to-date mammogram on any card, per clinic and family doctor.
WITH due AS (
    SELECT chavebeneficiarioplanosaude, max(em_atraso) AS late
    FROM {screening_status}
    WHERE compreferencia = 202412
    GROUP BY 1 HAVING max(em_dia) = 0
),
teams AS (
    SELECT DISTINCT chavebeneficiarioplanosaude, ds_multi_empresa, medico_familia
    FROM {cohort_care_team}
    WHERE compreferencia = 202412
)
SELECT d.chavebeneficiarioplanosaude, t.ds_multi_empresa, t.medico_familia, m.nome, m.celular, m.telefone, m.email,
    CASE WHEN d.late = 1 THEN 'em_atraso' ELSE 'sem_exames' END AS situacao,
    (SELECT max(x.data_realizacao) FROM exam_claim x
     WHERE replace(replace(x.cpf_beneficiario, '.', ''), '-', '') = NULLIF(replace(replace(m.cnp, '.', ''), '-', ''), '')
       AND x.data_realizacao <= DATE '2024-12-31') AS ultimo_exame
FROM due d
JOIN teams t USING (chavebeneficiarioplanosaude)
JOIN member m ON m.chave = d.chavebeneficiarioplanosaude
