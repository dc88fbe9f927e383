-- uses: vendas_por_nota, dim_cliente
WITH waits AS (
    SELECT tipo_cliente,
           lead(data_venda) OVER (PARTITION BY id_dim_cliente ORDER BY data_venda) AS again,
           (coalesce(again, DATE '2025-12-31') - data_venda)::INT AS wait_days
    FROM (SELECT DISTINCT id_dim_cliente, data_venda FROM vendas_por_nota
          WHERE data_venda <= DATE '2025-12-31')
    JOIN dim_cliente USING (id_dim_cliente)
), lengths AS (
    SELECT tipo_cliente, wait_days,
           (SELECT count(*) FROM waits o
            WHERE o.tipo_cliente = w.tipo_cliente AND o.wait_days >= w.wait_days) AS at_risk,
           count(again) AS repurchases, count(*) - count(again) AS censored
    FROM waits w GROUP BY tipo_cliente, wait_days
)
SELECT *, product(1 - repurchases / at_risk) OVER (PARTITION BY tipo_cliente ORDER BY wait_days)
              AS survival
FROM lengths
