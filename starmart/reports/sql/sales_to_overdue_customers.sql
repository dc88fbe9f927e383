-- uses: vendas_por_nota, dated_receivables
SELECT v.numero_nf, id_dim_cliente, id_dim_vendedor, data_venda, valor_total_venda,
       count(*) AS overdue_titles, coalesce(sum(valor_original), 0) AS overdue_amount
FROM vendas_por_nota v JOIN dated_receivables USING (id_dim_cliente)
WHERE data_vencimento < data_venda AND (data_recebimento IS NULL OR data_recebimento > data_venda)
GROUP BY ALL
