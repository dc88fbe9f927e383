-- uses: extract_days, product_versions
SELECT run, v.* EXCLUDE (gravado_em)
FROM (SELECT run, id, max(gravado_em) AS newest
      FROM produto JOIN extract_days ON gravado_em < cutoff GROUP BY ALL) p
JOIN product_versions v ON v.id_dim_produto = p.id AND v.gravado_em = p.newest
