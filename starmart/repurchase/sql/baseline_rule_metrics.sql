-- uses: labelled_examples
WITH profiled AS (
    SELECT target_recompra_90d = 1 AS positive, data_venda < DATE '2024-01-01' AS is_history,
           coalesce(avg(target_recompra_90d) FILTER (is_history) OVER (), 0) AS base_rate,
           avg(target_recompra_90d) FILTER (is_history) OVER (
               PARTITION BY numero_parcela, tipo_cliente, situacao_titulo, descricao_forma_pagamento
           ) AS rate
    FROM labelled_examples
), levels AS (
    SELECT coalesce(rate, base_rate) AS score, coalesce(rate > base_rate, false) AS chosen,
           count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives
    FROM profiled WHERE NOT is_history GROUP BY ALL
), counts AS (
    SELECT coalesce(sum(positives) FILTER (chosen), 0)::BIGINT AS tp,
           coalesce(sum(negatives) FILTER (chosen), 0)::BIGINT AS fp,
           coalesce(sum(negatives) FILTER (NOT chosen), 0)::BIGINT AS tn,
           coalesce(sum(positives) FILTER (NOT chosen), 0)::BIGINT AS fn
    FROM levels
)
SELECT *, (tp + tn) / greatest(tp + fp + tn + fn, 1) AS accuracy,
       tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score,
       (SELECT sum(p.positives * n.negatives * (1 + sign(p.score - n.score))) / 2
        FROM levels p, levels n) / nullif((tp + fn) * (tn + fp), 0) AS roc_auc
FROM counts
