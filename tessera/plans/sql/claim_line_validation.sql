-- Claim lines rejected for a missing accounting month.
SELECT chave, file_month, 'competencia_invalida' AS motivo FROM claim_line WHERE scompetencia IS NULL
