-- The feature store without its split.
-- uses: labelled_slice
SELECT numero_nf, id_dim_cliente, id_dim_vendedor, data_venda, id_dim_conta_receber,
       valor_total_venda, quantidade_total_itens, valor_parcela, numero_parcela,
       tipo_cliente, situacao_titulo, descricao_forma_pagamento, target_recompra_90d
FROM labelled_slice
WHERE proxima_compra IS NOT NULL
