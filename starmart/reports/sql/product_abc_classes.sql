-- uses: fato_venda, dim_produto, dim_fornecedor
WITH ranked AS (
    SELECT *, sum(revenue) OVER (ORDER BY revenue DESC, id_dim_produto) AS so_far,
           sum(revenue) FILTER (revenue > 0) OVER () AS whole
    FROM (SELECT id_dim_produto, fornecedor, coalesce(sum(valor_venda_real), 0) AS revenue
          FROM dim_produto
          LEFT JOIN dim_fornecedor ON id_dim_fornecedor = id_fornecedor
          LEFT JOIN fato_venda USING (id_dim_produto)
          GROUP BY ALL)
)
SELECT id_dim_produto, fornecedor, revenue,
       CASE WHEN revenue > 0 THEN so_far::DOUBLE / whole END AS cumulative_share,
       CASE WHEN revenue <= 0 THEN 'C'
            WHEN (so_far - revenue) * 100 < whole * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < whole * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
