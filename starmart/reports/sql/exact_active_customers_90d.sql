-- uses: vendas_por_nota, dim_tempo
SELECT data, count(data_venda) AS sale_count, count(DISTINCT id_dim_cliente) AS active_customers
FROM dim_tempo LEFT JOIN vendas_por_nota ON data_venda BETWEEN data - 89 AND data
WHERE ano BETWEEN 2021 AND 2025
GROUP BY data
