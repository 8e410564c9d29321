-- Person or company by the number of digits of the tax id.
SELECT chave, CASE WHEN length(regexp_replace(coalesce(cnp, ''), '[^0-9]', '', 'g')) = 11 THEN 'Fisica' ELSE 'Juridica' END AS tipo_pessoa
FROM entity
