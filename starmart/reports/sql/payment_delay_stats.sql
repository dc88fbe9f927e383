-- uses: dated_receivables, dim_cliente
SELECT year(data_vencimento)::INT AS ano, tipo_cliente, id_dim_forma_pagamento,
       count(*) AS title_count, avg((delay > 0)::INT) AS late_share, avg(delay) AS mean_delay,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_delay,
       coalesce(sum(valor_atual::DECIMAL(38, 2) - valor_original), 0) AS extra_charged
FROM (SELECT *, (data_recebimento - data_vencimento)::INT AS delay FROM dated_receivables)
JOIN dim_cliente USING (id_dim_cliente)
WHERE delay IS NOT NULL
GROUP BY ALL
