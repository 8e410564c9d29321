-- Plan network label of every member.
SELECT chave,
    CASE
        WHEN contrato_codigo = '1180' THEN 'PRODUTO APS'
        WHEN contrato_codigo IN ('2289', '80028', '21797', '21823', '2288') THEN 'AJUSTADA'
        WHEN codigo_produto IN ('482947196', '482958191', '482959190', '482960193',
                                '487263201', '487264209', '487265207', '487266205') THEN 'REFERENCIADA'
        WHEN codigo_produto IN ('470617140', '470618148', '473014143', '475135153', '482950196',
                                '482951194', '482952192', '482953191', '482956195', '482957193',
                                '482961191', '482962190', '482963198', '482964196', '488143215',
                                '488169219', '488173217', '492805229', '496521233', '496059239',
                                '499322245', '498701242', '498704247', '497683235', '497684233',
                                '497676232', '497677231', '497675234', '497674236') THEN 'PRODUTO APS'
        WHEN codigo_produto IN ('482948194', '482949192', '482954199', '482955197',
                                '482965194', '482966192') THEN 'REFERENCIADA-ESTADUAL'
        ELSE 'ABERTA'
    END AS grupoempresa_mv
FROM member
