-- uses: vendas_por_nota, fato_contas_receber
SELECT numero_nf, count(DISTINCT id_dim_cliente) AS customer_count,
       count(*) FILTER (is_sale) AS sale_count, count(*) FILTER (NOT is_sale) AS receivable_count,
       (SELECT count(*) FROM vendas_por_nota v JOIN fato_contas_receber r USING (numero_nf)
        WHERE v.numero_nf = d.numero_nf AND v.id_dim_cliente <> r.id_dim_cliente) AS crossed_rows
FROM (SELECT numero_nf, id_dim_cliente, true AS is_sale FROM vendas_por_nota
      UNION ALL
      SELECT numero_nf, id_dim_cliente, false FROM fato_contas_receber) d
WHERE numero_nf IS NOT NULL
GROUP BY numero_nf
HAVING customer_count > 1
