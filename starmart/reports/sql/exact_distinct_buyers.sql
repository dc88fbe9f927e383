-- uses: category_sales
SELECT period, categoria, count(*) AS line_count, count(DISTINCT id_dim_cliente) AS buyers
FROM (SELECT *, unnest([strftime(data, '%Y-%m'), ano::TEXT, 'all']) AS period FROM category_sales)
GROUP BY GROUPING SETS ((period, categoria), (period))
