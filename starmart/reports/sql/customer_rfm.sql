-- uses: vendas_por_nota
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM (SELECT id_dim_cliente, (DATE '2025-12-31' - max(data_venda))::INT AS recency_days,
             count(*) AS frequency, coalesce(sum(valor_total_venda), 0) AS monetary
      FROM vendas_por_nota WHERE data_venda <= DATE '2025-12-31' GROUP BY ALL)
