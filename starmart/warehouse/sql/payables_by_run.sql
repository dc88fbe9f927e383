-- uses: payable_versions, extract_days
SELECT run, v.* EXCLUDE (gravado_em)
FROM (SELECT run, id, max(gravado_em) AS newest
      FROM conta_pagar JOIN extract_days ON gravado_em < cutoff GROUP BY ALL) p
JOIN payable_versions v ON v.id_dim_conta_pagar = p.id AND v.gravado_em = p.newest
