-- uses: category_sales
SELECT period, categoria, count(*) AS line_count, count(DISTINCT id_dim_cliente) AS customer_count,
       coalesce(sum(quantidade), 0)::BIGINT AS units, coalesce(sum(valor_venda_real), 0) AS revenue,
       coalesce(sum(quantidade * valor_unitario::DECIMAL(38, 2) - valor_venda_real), 0) AS discount
FROM (SELECT *, unnest([strftime(data, '%Y-%m'), ano || '-Q' || trimestre, ano::TEXT, 'all'])
                    AS period
      FROM category_sales)
GROUP BY GROUPING SETS ((period, categoria), (period))
