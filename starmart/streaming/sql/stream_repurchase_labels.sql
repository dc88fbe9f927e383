-- uses: purchase_days
SELECT *, (proxima_compra - data_venda)::INT AS dias_para_proxima_compra,
       coalesce(proxima_compra - data_venda <= 90, false)::INT AS target_recompra_90d
FROM (SELECT * EXCLUDE (amount),
             lead(data_venda) OVER (PARTITION BY id_dim_cliente ORDER BY data_venda)
                 AS proxima_compra
      FROM purchase_days)
