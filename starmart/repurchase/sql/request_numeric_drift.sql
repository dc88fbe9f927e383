-- uses: labelled_examples
WITH sides AS (
    SELECT true AS in_store,
           valor_total_venda, quantidade_total_itens, valor_parcela, numero_parcela
    FROM labelled_examples
    UNION ALL
    SELECT false, valor_total_venda, quantidade_total_itens, valor_parcela, numero_parcela
    FROM (SELECT DISTINCT * FROM pedido_previsao)
), bins AS (
    SELECT feature, len([n FOR n IN range(63) IF x >= 2 ** n]) AS bin,
           count(*) FILTER (in_store) AS learnt, count(*) FILTER (NOT in_store) AS asked
    FROM (UNPIVOT sides ON COLUMNS(* EXCLUDE in_store) INTO NAME feature VALUE x)
    WHERE isfinite(x)
    GROUP BY 1, 2
)
SELECT feature, sum(learnt)::BIGINT AS store_values, sum(asked)::BIGINT AS request_values,
       sum((q - p) * ln(q / p)) AS stability_index
FROM (SELECT *, (learnt + 0.5) / sum(learnt + 0.5) OVER (PARTITION BY feature) AS p,
             (asked + 0.5) / sum(asked + 0.5) OVER (PARTITION BY feature) AS q
      FROM bins)
GROUP BY feature
