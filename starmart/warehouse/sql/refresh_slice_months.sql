-- Both slices share their dimensions, so comparing keys and measures compares whole rows.
-- uses: recorded_sales, receivable_versions, dim_cliente
WITH sides(side, cutoff) AS (
    VALUES ('old', TIMESTAMP '2025-12-01'), ('new', TIMESTAMP 'infinity')
), sales AS (
    SELECT side, numero_nf, id_dim_cliente, id_dim_vendedor, id_dim_tempo_venda,
           sum(valor_venda_real) AS amount, sum(quantidade) AS units
    FROM recorded_sales JOIN sides ON gravado_em < cutoff
    GROUP BY ALL
), titles AS (
    SELECT side, v.* EXCLUDE (id_dim_cliente, valor_original, valor_atual, gravado_em, linked_at)
    FROM (SELECT side, cutoff, id, max(gravado_em) AS newest
          FROM conta_receber JOIN sides ON gravado_em < cutoff GROUP BY ALL) r
    JOIN receivable_versions v
      ON v.id_dim_conta_receber = r.id AND v.gravado_em = r.newest AND v.linked_at < r.cutoff
    SEMI JOIN dim_cliente USING (id_dim_cliente)
), compared AS (
    SELECT * EXCLUDE (side), bool_or(side = 'old') AS in_old, bool_or(side = 'new') AS in_new
    FROM sales LEFT JOIN titles USING (side, numero_nf)
    GROUP BY ALL
)
SELECT id_dim_tempo_venda // 10000 AS ano, id_dim_tempo_venda // 100 % 100 AS mes,
       count(*) FILTER (in_old) AS rows_before, count(*) FILTER (NOT in_old) AS rows_added,
       count(*) FILTER (NOT in_new) AS rows_removed, count(*) FILTER (in_new) AS rows_after,
       bool_or(in_old <> in_new) AS rewritten
FROM compared
GROUP BY ALL
