-- Latest ended suspension of each contract with its decoded reason.
WITH s AS (
    SELECT *, row_number() OVER (PARTITION BY contrato ORDER BY inicio DESC, chave ASC) AS rn
    FROM contract_event WHERE classe = -1895914655 AND fim IS NOT NULL
)
SELECT c.chavecontrato, s.inicio AS data_suspensao,
    CASE WHEN s.motivo IS NULL THEN NULL WHEN ct.chave IS NOT NULL THEN ct.nome ELSE CAST(s.motivo AS VARCHAR) END AS motivo_suspensao
FROM contract c
LEFT JOIN s ON s.contrato = c.chavecontrato AND s.rn = 1
LEFT JOIN code_table ct ON ct.chave = s.motivo
