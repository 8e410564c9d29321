-- Own-clinic, rehabilitation or network care per claim line.
WITH l AS (SELECT DISTINCT chave, credenciado, executante FROM claim_line)
SELECT l.chave,
    CASE WHEN b.codigo IN ('718555', '40043', '36319') OR e.codigo IN ('718555', '40043', '36319') THEN 'CIAS'
         WHEN b.codigo IN ('88888', '55555') OR e.codigo IN ('88888', '55555') THEN 'Reabilitação'
         ELSE 'Rede' END AS tipo_rede
FROM l LEFT JOIN entity b ON b.chave = l.credenciado LEFT JOIN entity e ON e.chave = l.executante
