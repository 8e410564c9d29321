-- Paid cost and lines per file month and procedure cost group; unknown procedures keep their key.
WITH l AS (SELECT DISTINCT chave, file_month, procedimento, total FROM claim_line),
p AS (SELECT chave, nome FROM code_table WHERE classe = -1895970001),
g AS (
    SELECT l.file_month, l.total,
        CASE WHEN p.chave IS NULL THEN '' ELSE
            (CASE WHEN instr(p.nome, '-Ato') > 0 THEN substr(p.nome, 1, instr(p.nome, '-Ato') - 1) ELSE '' END) ||
            (CASE WHEN instr(p.nome, '- Ato') > 0 THEN substr(p.nome, 1, instr(p.nome, '- Ato') - 1) ELSE '' END)
        END AS grupo,
        CASE WHEN p.chave IS NULL THEN l.procedimento END AS procedimento
    FROM l LEFT JOIN p ON p.chave = l.procedimento
)
SELECT file_month, grupo, procedimento, count(*) AS linhas, CAST(sum(total) AS DECIMAL(28,6)) AS custo
FROM g GROUP BY 1, 2, 3
