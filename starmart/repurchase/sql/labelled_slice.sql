-- uses: slice_analitico
SELECT *, (proxima_compra - data_venda)::INT AS dias_para_proxima_compra,
       coalesce(proxima_compra - data_venda <= 90, false)::INT AS target_recompra_90d
FROM (SELECT *, lead(data_venda) OVER (
                    PARTITION BY id_dim_cliente
                    ORDER BY data_venda, numero_nf NULLS LAST, numero_parcela NULLS LAST,
                             id_dim_vendedor, id_dim_conta_receber NULLS LAST) AS proxima_compra
      FROM slice_analitico)
