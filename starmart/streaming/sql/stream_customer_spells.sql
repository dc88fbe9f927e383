-- uses: purchase_days
WITH gaps AS (
    SELECT *, data_venda - lag(data_venda) OVER (PARTITION BY id_dim_cliente ORDER BY data_venda)
                  AS gap
    FROM purchase_days
)
SELECT id_dim_cliente, min(data_venda) AS first_day, max(data_venda) AS last_day,
       sum(invoice_count)::BIGINT AS invoice_count, sum(amount) AS amount
FROM (SELECT *, count(*) FILTER (gap > 90) OVER (PARTITION BY id_dim_cliente ORDER BY data_venda)
                    AS spell
      FROM gaps)
GROUP BY id_dim_cliente, spell
