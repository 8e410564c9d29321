-- Paid cost, denied amount and lines per file month and care network.
WITH l AS (SELECT DISTINCT chave, file_month, credenciado, executante, total, glosado FROM claim_line),
n AS (
    SELECT l.*,
        CASE WHEN b.codigo IN ('718555', '40043', '36319') OR e.codigo IN ('718555', '40043', '36319') THEN 'CIAS'
             WHEN b.codigo IN ('88888', '55555') OR e.codigo IN ('88888', '55555') THEN 'Reabilitação'
             ELSE 'Rede' END AS tipo_rede
    FROM l LEFT JOIN entity b ON b.chave = l.credenciado LEFT JOIN entity e ON e.chave = l.executante
)
SELECT file_month, tipo_rede, count(*) AS linhas,
    CAST(sum(total) AS DECIMAL(28,6)) AS custo, CAST(sum(glosado) AS DECIMAL(28,6)) AS glosado
FROM n GROUP BY 1, 2
