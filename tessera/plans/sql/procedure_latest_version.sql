-- Newest version of each procedure code.
SELECT codigo, chave, vigencia, nome FROM (
    SELECT *, row_number() OVER (PARTITION BY codigo ORDER BY vigencia DESC NULLS LAST, chave DESC) AS rn
    FROM code_table WHERE classe = -1895970001
) WHERE rn = 1
