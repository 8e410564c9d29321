-- Lines whose authorization has an emergency visit in the same file month.
WITH l AS (SELECT DISTINCT chave, file_month, numero FROM claim_line)
SELECT l.chave, CAST(CASE WHEN EXISTS (
    SELECT 1 FROM claim_line x WHERE x.file_month = l.file_month AND x.numero = l.numero AND x.procedimento = 25023641
) THEN 1 ELSE 0 END AS INTEGER) AS pronto_socorro
FROM l
