-- Administration fee and charged amount per claim line.
SELECT chave, cobbc * taxaadminperccob / 100 AS taxa_admin, cobbc + coalesce(cobbc * taxaadminperccob / 100, 0) AS valor_cobranca
FROM (SELECT DISTINCT chave, cobbc, taxaadminperccob FROM claim_line)
