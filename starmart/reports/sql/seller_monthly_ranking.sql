-- uses: vendas_por_nota, dim_vendedor
WITH monthly AS (
    SELECT id_dim_vendedor, date_trunc('month', data_venda) AS first_day, count(*) AS sale_count,
           coalesce(sum(valor_total_venda), 0) AS revenue
    FROM vendas_por_nota GROUP BY ALL
)
SELECT m.id_dim_vendedor, year(m.first_day)::INT AS ano, month(m.first_day)::INT AS mes,
       nome_vendedor, m.sale_count, m.revenue,
       rank() OVER (PARTITION BY m.first_day ORDER BY m.revenue DESC)::INT AS month_rank,
       coalesce(p.revenue, 0) AS previous_revenue,
       sum(m.revenue) OVER (PARTITION BY m.id_dim_vendedor, year(m.first_day) ORDER BY m.first_day)
           AS year_to_date
FROM monthly m
LEFT JOIN dim_vendedor USING (id_dim_vendedor)
LEFT JOIN monthly p
  ON p.id_dim_vendedor = m.id_dim_vendedor AND p.first_day = m.first_day - INTERVAL 1 MONTH
