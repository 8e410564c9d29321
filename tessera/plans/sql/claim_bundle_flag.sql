-- Bundle claims and whether any item points at them.
WITH l AS (SELECT DISTINCT chave, unificador FROM claim_line)
SELECT l.chave, CAST(CASE WHEN l.unificador IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS pacote,
    CAST(CASE WHEN EXISTS (SELECT 1 FROM bundle_item b WHERE b.unificador = l.chave) THEN 1 ELSE 0 END AS INTEGER) AS tem_itens
FROM l
