-- The report subset of the ride export with calendar order numbers.
SELECT id_viagem, data_solicitacao_local, hora_solicitacao_local, semana,
    CAST(CASE semana WHEN 'domingo' THEN 1 WHEN 'segunda-feira' THEN 2 WHEN 'terça-feira' THEN 3
        WHEN 'quarta-feira' THEN 4 WHEN 'quinta-feira' THEN 5 WHEN 'sexta-feira' THEN 6 WHEN 'sábado' THEN 7 ELSE 0 END AS INTEGER) AS seq_semana,
    periodo,
    CAST(CASE periodo WHEN 'MANHA' THEN 1 WHEN 'TARDE' THEN 2 WHEN 'NOITE' THEN 3 ELSE 0 END AS INTEGER) AS seq_periodo,
    upper(grup) AS agrupamento, programa, grupo, cidade, bairropartida, bairrodestino, km, duracao_min,
    valor_transacao_brl_com_tributos, comp
FROM trip
