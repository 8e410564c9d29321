-- Billing discount of invoice orders, rounded to cents.
SELECT chavepedido, CASE WHEN classepedido = -1895922225
    THEN CAST(floor(vlrdescontocobranca * liquido + 0.5) / 100 AS DECIMAL(18,2)) END AS desconto_cobranca
FROM revenue_line
