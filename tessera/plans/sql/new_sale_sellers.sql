-- Contracts with the seller's upper-cased name and party type.
SELECT c.chavecontrato, upper(e.nome) AS vendedor,
    CASE WHEN c.classecontratochave = -1895936043 THEN 'PF' ELSE 'PJ' END AS tipo_pessoa,
    CAST(CASE WHEN e.nome IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS nova_venda
FROM contract c LEFT JOIN entity e ON e.chave = c.svendedor
