-- uses: vendas_por_nota
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT id_dim_cliente, date_trunc('month', min(data_venda))::DATE AS cohort_month
          FROM vendas_por_nota GROUP BY ALL)
)
SELECT cohort_month, date_diff('month', cohort_month, data_venda)::INT AS months_since, cohort_size,
       count(DISTINCT id_dim_cliente) AS active_customers,
       active_customers / cohort_size AS retention, coalesce(sum(valor_total_venda), 0) AS revenue
FROM vendas_por_nota JOIN members USING (id_dim_cliente)
GROUP BY cohort_month, months_since, cohort_size
