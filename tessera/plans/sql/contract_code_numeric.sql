-- Contract codes read as whole numbers.
SELECT chavecontrato, n AS codigo_num, CAST(CASE WHEN n IS NULL THEN 0 ELSE 1 END AS INTEGER) AS codigo_valido
FROM (SELECT chavecontrato, CASE WHEN regexp_full_match(trim(codcontrato), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(codcontrato), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS n FROM contract)
