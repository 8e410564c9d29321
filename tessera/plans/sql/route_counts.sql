-- Trips per group and directed route.
SELECT agrupamento, bairropartida, bairrodestino,
    coalesce(bairropartida, '') || ' - ' || coalesce(bairrodestino, '') AS rota, viagens
FROM (SELECT upper(grup) AS agrupamento, bairropartida, bairrodestino, count(*) AS viagens
      FROM trip GROUP BY 1, 2, 3)
