-- Class name of each claim line's billing provider, carrying the key on at a miss.
WITH l AS (SELECT DISTINCT chave, credenciado FROM claim_line),
x AS (SELECT l.chave, CASE WHEN e.chave IS NOT NULL THEN e.classe ELSE l.credenciado END AS x
      FROM l LEFT JOIN entity e ON e.chave = l.credenciado)
SELECT x.chave, CASE WHEN ct.chave IS NOT NULL THEN ct.nome ELSE CAST(x.x AS VARCHAR) END AS credenciado_classe_nome
FROM x LEFT JOIN code_table ct ON ct.chave = x.x
