-- uses: labelled_slice
SELECT id_dim_cliente, numero_nf, data_venda, id_dim_conta_receber
FROM labelled_slice
WHERE proxima_compra IS NULL
