-- uses: receivable_versions, extract_days, customers_by_run
SELECT r.run, v.* EXCLUDE (gravado_em, linked_at)
FROM (SELECT run, cutoff, id, max(gravado_em) AS newest
      FROM conta_receber JOIN extract_days ON gravado_em < cutoff GROUP BY ALL) r
JOIN receivable_versions v
  ON v.id_dim_conta_receber = r.id AND v.gravado_em = r.newest AND v.linked_at < r.cutoff
SEMI JOIN customers_by_run c ON c.id_dim_cliente = v.id_dim_cliente AND c.run <= r.run
