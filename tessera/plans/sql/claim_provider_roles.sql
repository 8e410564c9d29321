-- Codes and names of the provider roles and the member of each claim line.
WITH l AS (SELECT DISTINCT chave, credenciado, solicitante, executante, dependente FROM claim_line)
SELECT l.chave,
    CASE WHEN c.chave IS NOT NULL THEN c.codigo ELSE CAST(l.credenciado AS VARCHAR) END AS credenciado_codigo,
    CASE WHEN c.chave IS NOT NULL THEN c.nome ELSE CAST(l.credenciado AS VARCHAR) END AS credenciado_nome,
    CASE WHEN s.chave IS NOT NULL THEN s.codigo ELSE CAST(l.solicitante AS VARCHAR) END AS solicitante_codigo,
    CASE WHEN s.chave IS NOT NULL THEN s.nome ELSE CAST(l.solicitante AS VARCHAR) END AS solicitante_nome,
    CASE WHEN e.chave IS NOT NULL THEN e.codigo ELSE CAST(l.executante AS VARCHAR) END AS executante_codigo,
    CASE WHEN e.chave IS NOT NULL THEN e.nome ELSE CAST(l.executante AS VARCHAR) END AS executante_nome,
    CASE WHEN m.chave IS NOT NULL THEN m.nome ELSE CAST(l.dependente AS VARCHAR) END AS dependente_nome
FROM l
LEFT JOIN entity c ON c.chave = l.credenciado
LEFT JOIN entity s ON s.chave = l.solicitante
LEFT JOIN entity e ON e.chave = l.executante
LEFT JOIN member m ON m.chave = l.dependente
