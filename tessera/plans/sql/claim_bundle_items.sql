-- Items of the bundles filed in 202412, once each, with the parent's month.
WITH p AS (SELECT DISTINCT chave, scompetencia FROM claim_line WHERE file_month = 202412),
i AS (SELECT DISTINCT * FROM bundle_item)
SELECT i.chave, i.unificador, i.procedimento, CAST(202412 AS INTEGER) AS file_month, p.scompetencia,
    CAST(floor(i.quantidadecobrada * 100 + 0.5) / 100 AS DECIMAL(18,2)) AS qtd_item_pacote, CAST(floor(i.total * 100 + 0.5) / 100 AS DECIMAL(18,2)) AS pago_item_pacote,
    CAST(floor(i.cobrado * 100 + 0.5) / 100 AS DECIMAL(18,2)) AS cobrado_item_pacote, CAST(floor(i.glosado * 100 + 0.5) / 100 AS DECIMAL(18,2)) AS glosado_item_pacote,
    CAST(floor(i.coparticip * 100 + 0.5) / 100 AS DECIMAL(18,2)) AS coparticip
FROM i JOIN p ON p.chave = i.unificador
