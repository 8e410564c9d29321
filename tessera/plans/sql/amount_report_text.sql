-- Revenue amounts as report text with a decimal comma.
SELECT chavepedido,
    replace(CAST(CAST(floor(bruto * 100 + 0.5) / 100 AS DECIMAL(38,2)) AS VARCHAR), '.', ',') AS bruto_texto,
    replace(CAST(CAST(floor(liquido * 100 + 0.5) / 100 AS DECIMAL(38,2)) AS VARCHAR), '.', ',') AS liquido_texto
FROM revenue_line
