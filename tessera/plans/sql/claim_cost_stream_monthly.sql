-- Distinct lines and their cost per file month and contract.
SELECT file_month, contratante, count(*) AS linhas, CAST(sum(total) AS DECIMAL(28,6)) AS custo
FROM (SELECT DISTINCT chave, file_month, contratante, total FROM claim_line) GROUP BY 1, 2
