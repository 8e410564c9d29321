-- Age band of each claim line's member on 2024-12-31.
SELECT chave, CASE
        WHEN age <= 18 THEN '00 a 18' WHEN age <= 23 THEN '19 a 23' WHEN age <= 28 THEN '24 a 28'
        WHEN age <= 33 THEN '29 a 33' WHEN age <= 38 THEN '34 a 38' WHEN age <= 43 THEN '39 a 43'
        WHEN age <= 48 THEN '44 a 48' WHEN age <= 53 THEN '49 a 53' WHEN age <= 58 THEN '54 a 58'
        ELSE '59 e acima' END AS faixa_etaria
FROM (SELECT l.chave, year(DATE '2024-12-31') - year(m.dtnascimento) - CASE WHEN 12 < month(m.dtnascimento) OR (12 = month(m.dtnascimento) AND 31 < day(m.dtnascimento)) THEN 1 ELSE 0 END AS age
      FROM (SELECT DISTINCT chave, dependente FROM claim_line) l
      LEFT JOIN member m ON m.chave = l.dependente)
