-- uses: labelled_slice
SELECT numero_nf, id_dim_cliente, id_dim_vendedor, data_venda, id_dim_conta_receber, numero_parcela,
       proxima_compra, dias_para_proxima_compra, target_recompra_90d
FROM labelled_slice
