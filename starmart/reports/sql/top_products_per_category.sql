-- uses: category_sales
SELECT ano, categoria,
       row_number() OVER (PARTITION BY ano, categoria ORDER BY revenue DESC, id_dim_produto)::INT
           AS sales_rank,
       id_dim_produto, descricao_produto, revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY ano, categoria), 0)
           AS category_share
FROM (SELECT ano, categoria, id_dim_produto, descricao_produto,
             coalesce(sum(valor_venda_real), 0) AS revenue
      FROM category_sales GROUP BY ALL)
QUALIFY sales_rank <= 10
