-- Cohort history rows for 202301..202412 with member attributes.
WITH months AS (
    SELECT CAST((i // 12) * 100 + i % 12 + 1 AS INTEGER) AS m FROM range(2023 * 12, 2025 * 12) t(i)
),
cohort AS (
    SELECT DISTINCT e.chavebeneficiarioplanosaude, mo.m AS compreferencia, e.numerocartao AS carteirinha
    FROM enrolment e
    JOIN member m ON m.chave = e.chavebeneficiarioplanosaude
    JOIN months mo ON mo.m BETWEEN e.inicio_comp AND e.fim_comp
    WHERE e.classe_beneficiario = -1895935845
      AND m.sexo = 'FEMININO'
      AND m.dtnascimento IS NOT NULL
      AND year(last_day(make_date(CAST(mo.m // 100 AS INTEGER), CAST(mo.m % 100 AS INTEGER), 1))) - year(m.dtnascimento) - CASE WHEN month(last_day(make_date(CAST(mo.m // 100 AS INTEGER), CAST(mo.m % 100 AS INTEGER), 1))) < month(m.dtnascimento) OR (month(last_day(make_date(CAST(mo.m // 100 AS INTEGER), CAST(mo.m % 100 AS INTEGER), 1))) = month(m.dtnascimento) AND day(last_day(make_date(CAST(mo.m // 100 AS INTEGER), CAST(mo.m % 100 AS INTEGER), 1))) < day(m.dtnascimento)) THEN 1 ELSE 0 END BETWEEN 50 AND 69
      AND (e.tipo_empresa NOT IN ('INTERCAMBIO', 'SOU') OR m.contrato_codigo = '7830')
),
snapshot AS (
    SELECT DISTINCT
        c.chavebeneficiarioplanosaude, m.codigo, c.carteirinha,
        NULLIF(replace(replace(m.cnp, '.', ''), '-', ''), '') AS cpf,
        m.nome, m.sexo, m.dtnascimento, m.idade, m.cidade, m.bairro, m.celular, m.telefone, m.email,
        m.status_ans, m.status_plano, m.aps, m.nome_aps, m.contrato_codigo, m.contrato_nome,
        m.codigo_produto, m.nome_produto,
        coalesce(m.grupo_contrato_codigo, m.contrato_nome) AS grupoempresa,
        CASE
        WHEN m.contrato_codigo = '1180' THEN 'PRODUTO APS'
        WHEN m.contrato_codigo IN ('2289', '80028', '21797', '21823', '2288') THEN 'AJUSTADA'
        WHEN m.codigo_produto IN ('482947196', '482958191', '482959190', '482960193',
                                '487263201', '487264209', '487265207', '487266205') THEN 'REFERENCIADA'
        WHEN m.codigo_produto IN ('470617140', '470618148', '473014143', '475135153', '482950196',
                                '482951194', '482952192', '482953191', '482956195', '482957193',
                                '482961191', '482962190', '482963198', '482964196', '488143215',
                                '488169219', '488173217', '492805229', '496521233', '496059239',
                                '499322245', '498701242', '498704247', '497683235', '497684233',
                                '497676232', '497677231', '497675234', '497674236') THEN 'PRODUTO APS'
        WHEN m.codigo_produto IN ('482948194', '482949192', '482954199', '482955197',
                                '482965194', '482966192') THEN 'REFERENCIADA-ESTADUAL'
        ELSE 'ABERTA'
    END AS grupoempresa_mv,
        c.compreferencia,
        coalesce(m.codigo, '') || CAST(c.compreferencia AS VARCHAR) AS chave_mes,
        last_day(make_date(CAST(c.compreferencia // 100 AS INTEGER), CAST(c.compreferencia % 100 AS INTEGER), 1)) AS data_referencia
    FROM cohort c
    JOIN member m ON m.chave = c.chavebeneficiarioplanosaude
)
SELECT chavebeneficiarioplanosaude, codigo, carteirinha, cpf, nome, sexo, dtnascimento, idade, cidade, bairro, celular, telefone, email, status_ans, status_plano, aps, nome_aps, contrato_codigo, contrato_nome, codigo_produto, nome_produto, grupoempresa, grupoempresa_mv, compreferencia, chave_mes, data_referencia FROM snapshot
