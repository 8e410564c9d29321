SELECT DISTINCT l.chave,
       coalesce(l.solicitante = l.credenciado, false)::INT AS solicitante_credenciado,
       coalesce(l.solicitante = l.executante, false)::INT AS solicitante_executante,
       EXISTS (SELECT 1 FROM provider_link p
               WHERE p.credenciado = l.credenciado AND p.solicitante = l.solicitante
                 AND p.competencia = year(l.scompetencia) * 100 + month(l.scompetencia))::INT AS solicitante_vinculado
FROM claim_line l
