-- uses: vendas_por_nota
SELECT *, (proxima_compra - data_venda)::INT AS dias_para_proxima_compra,
       coalesce(proxima_compra - data_venda <= 90, false)::INT AS target_recompra_90d
FROM (SELECT numero_nf, id_dim_cliente, id_dim_vendedor, data_venda,
             lead(data_venda) OVER (
                 PARTITION BY id_dim_cliente
                 ORDER BY data_venda, numero_nf NULLS LAST, id_dim_vendedor) AS proxima_compra
      FROM vendas_por_nota)
