-- uses: vendas_por_nota, receivable_versions, dim_cliente, dim_situacao_titulo, dim_forma_pagamento
WITH titles AS (
    SELECT * EXCLUDE (id_dim_cliente)
    FROM receivable_versions SEMI JOIN dim_cliente USING (id_dim_cliente)
    WHERE gravado_em >= (SELECT coalesce(max(r.gravado_em), DATE '2025-07-01') FROM conta_receber r
                         WHERE r.id = id_dim_conta_receber AND r.gravado_em < DATE '2025-07-01')
    QUALIFY gravado_em = max(gravado_em) OVER (PARTITION BY id_dim_conta_receber)
)
SELECT v.numero_nf, id_dim_cliente, id_dim_vendedor, id_dim_conta_receber, id_dim_situacao,
       id_dim_forma_pagamento, data_venda,
       strptime(id_dim_tempo_vencimento::TEXT, '%Y%m%d')::DATE AS data_vencimento,
       strptime(id_dim_tempo_recebimento::TEXT, '%Y%m%d')::DATE AS data_recebimento,
       valor_total_venda, quantidade_total_itens, valor_parcela, numero_parcela, cliente,
       tipo_cliente, situacao_titulo, descricao_forma_pagamento,
       year(data_venda)::INT AS ano, month(data_venda)::INT AS mes
FROM vendas_por_nota v
JOIN dim_cliente USING (id_dim_cliente)
LEFT JOIN titles USING (numero_nf)
LEFT JOIN dim_situacao_titulo USING (id_dim_situacao)
LEFT JOIN dim_forma_pagamento USING (id_dim_forma_pagamento)
