-- uses: vendas_por_nota, dated_receivables, dim_cliente, dim_situacao_titulo, dim_forma_pagamento
SELECT v.numero_nf, v.id_dim_cliente, id_dim_vendedor, id_dim_conta_receber, id_dim_situacao,
       id_dim_forma_pagamento, data_venda, data_vencimento, data_recebimento, valor_total_venda,
       quantidade_total_itens, valor_parcela, numero_parcela, cliente, tipo_cliente,
       situacao_titulo, descricao_forma_pagamento,
       year(data_venda)::INT AS ano, month(data_venda)::INT AS mes
FROM vendas_por_nota v
JOIN dim_cliente USING (id_dim_cliente)
LEFT JOIN dated_receivables USING (numero_nf)
LEFT JOIN dim_situacao_titulo USING (id_dim_situacao)
LEFT JOIN dim_forma_pagamento USING (id_dim_forma_pagamento)
