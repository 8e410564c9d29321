-- Claim amounts rounded to cents and taxes to tenths, halves upward.
SELECT chave, file_month, CAST(floor(quantidadecobrada * 100 + 0.5) / 100 AS DECIMAL(18,2)) AS quantidadecobrada, CAST(floor(total * 100 + 0.5) / 100 AS DECIMAL(18,2)) AS total, CAST(floor(cobrado * 100 + 0.5) / 100 AS DECIMAL(18,2)) AS cobrado, CAST(floor(glosado * 100 + 0.5) / 100 AS DECIMAL(18,2)) AS glosado, CAST(floor(coparticip * 100 + 0.5) / 100 AS DECIMAL(18,2)) AS coparticip,
    CAST(floor(iss * 10 + 0.5) / 10 AS DECIMAL(18,2)) AS iss, CAST(floor(cofins * 10 + 0.5) / 10 AS DECIMAL(18,2)) AS cofins, CAST(floor(csll * 10 + 0.5) / 10 AS DECIMAL(18,2)) AS csll, CAST(floor(pis * 10 + 0.5) / 10 AS DECIMAL(18,2)) AS pis, CAST(floor(inss * 10 + 0.5) / 10 AS DECIMAL(18,2)) AS inss, CAST(floor(ir * 10 + 0.5) / 10 AS DECIMAL(18,2)) AS ir, CAST(floor(issretfon * 10 + 0.5) / 10 AS DECIMAL(18,2)) AS issretfon, CAST(floor(inssretfo * 10 + 0.5) / 10 AS DECIMAL(18,2)) AS inssretfo, CAST(floor(cofinsrefo * 10 + 0.5) / 10 AS DECIMAL(18,2)) AS cofinsrefo, CAST(floor(csllrefo * 10 + 0.5) / 10 AS DECIMAL(18,2)) AS csllrefo, CAST(floor(pisrefo * 10 + 0.5) / 10 AS DECIMAL(18,2)) AS pisrefo, CAST(floor(irretfont * 10 + 0.5) / 10 AS DECIMAL(18,2)) AS irretfont
FROM (SELECT DISTINCT * FROM claim_line)
