-- A member resolves if this run or an earlier one loaded it.
-- uses: dated_lines, extract_days, products_by_run, customers_by_run, sellers_by_run
SELECT e.run, l.* EXCLUDE (gravado_em)
       REPLACE (CASE WHEN s.since <= e.run THEN l.id_dim_vendedor ELSE -1 END AS id_dim_vendedor)
FROM dated_lines l
JOIN (SELECT id_dim_produto, min(run) AS since FROM products_by_run GROUP BY ALL) p
  USING (id_dim_produto)
JOIN (SELECT id_dim_cliente, min(run) AS since FROM customers_by_run GROUP BY ALL) c
  USING (id_dim_cliente)
LEFT JOIN (SELECT id_dim_vendedor, min(run) AS since FROM sellers_by_run GROUP BY ALL) s
  USING (id_dim_vendedor)
JOIN extract_days e ON l.gravado_em < e.cutoff AND greatest(p.since, c.since) <= e.run
