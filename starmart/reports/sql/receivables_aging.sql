-- uses: dated_receivables, dim_cliente
SELECT id_dim_cliente, tipo_cliente, count(*) AS open_titles,
       coalesce(sum(valor_atual) FILTER (age <= 0), 0) AS not_due,
       coalesce(sum(valor_atual) FILTER (age BETWEEN 1 AND 30), 0) AS days_1_30,
       coalesce(sum(valor_atual) FILTER (age BETWEEN 31 AND 60), 0) AS days_31_60,
       coalesce(sum(valor_atual) FILTER (age BETWEEN 61 AND 90), 0) AS days_61_90,
       coalesce(sum(valor_atual) FILTER (age > 90), 0) AS days_over_90,
       coalesce(sum(valor_atual), 0) AS open_amount, max(age)::INT AS oldest_age
FROM (SELECT *, DATE '2025-12-31' - data_vencimento AS age FROM dated_receivables)
JOIN dim_cliente USING (id_dim_cliente)
WHERE data_recebimento IS NULL OR data_recebimento > DATE '2025-12-31'
GROUP BY ALL
