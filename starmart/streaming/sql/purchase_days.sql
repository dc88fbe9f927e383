-- uses: dim_cliente
SELECT id_dim_cliente, n.data_venda::DATE AS data_venda, count(*) AS invoice_count,
       coalesce(sum(valor), 0) AS amount
FROM nota_fiscal n JOIN dim_cliente ON id_dim_cliente = id_cliente
WHERE n.data_venda::DATE BETWEEN DATE '2010-01-01' AND DATE '2030-12-31'
GROUP BY 1, 2
