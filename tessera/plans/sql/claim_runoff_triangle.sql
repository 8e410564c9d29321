-- Claim cost by month of care and months until filing, every cell up to the latest file month.
WITH lines AS (
    SELECT DISTINCT chave, total,
        year(atendimentoini) * 12 + month(atendimentoini) - 1 AS care,
        (file_month // 100) * 12 + file_month % 100 - 1 AS filed
    FROM claim_line
),
latest AS (SELECT max(filed) AS filed FROM lines),
grid AS (
    SELECT c.care, unnest(range(0, greatest(l.filed - c.care, 0) + 1)) AS lag
    FROM (SELECT DISTINCT care FROM lines) c, latest l
)
SELECT
    CAST((g.care // 12) * 100 + g.care % 12 + 1 AS INTEGER) AS mes_atendimento,
    CAST(g.lag AS INTEGER) AS defasagem,
    (SELECT count(*) FROM lines x WHERE x.care = g.care AND greatest(x.filed - x.care, 0) = g.lag) AS linhas,
    CAST(coalesce((SELECT sum(total) FROM lines x WHERE x.care = g.care AND greatest(x.filed - x.care, 0) = g.lag), 0) AS DECIMAL(28,6)) AS custo,
    CAST(coalesce((SELECT sum(total) FROM lines x WHERE x.care = g.care AND greatest(x.filed - x.care, 0) <= g.lag), 0) AS DECIMAL(28,6)) AS custo_acumulado
FROM grid g
