-- Chain-ladder estimate from the run-off triangle, for months of care since the first file month.
WITH t AS (
    SELECT * FROM {claim_runoff_triangle} WHERE mes_atendimento >= (SELECT min(file_month) FROM claim_line)
),
f AS (
    SELECT a.defasagem, CASE WHEN sum(a.custo_acumulado) = 0 THEN 1.0
        ELSE CAST(sum(b.custo_acumulado) AS DOUBLE) / CAST(sum(a.custo_acumulado) AS DOUBLE) END AS f
    FROM t a JOIN t b ON b.mes_atendimento = a.mes_atendimento AND b.defasagem = a.defasagem + 1 GROUP BY 1
),
latest AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY mes_atendimento ORDER BY defasagem DESC) = 1),
g AS (
    SELECT l.mes_atendimento, l.defasagem, l.custo_acumulado AS custo_atual,
        coalesce((SELECT product(f.f) FROM f WHERE f.defasagem >= l.defasagem), 1.0) AS fator
    FROM latest l
)
SELECT *, CAST(custo_atual AS DOUBLE) * fator AS custo_final, CAST(custo_atual AS DOUBLE) * fator - CAST(custo_atual AS DOUBLE) AS reserva
FROM g
