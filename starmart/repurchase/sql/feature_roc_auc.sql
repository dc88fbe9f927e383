-- The rank-sum form of ROC AUC, with tied values sharing their mean rank.
-- uses: labelled_examples
WITH ranked AS (
    SELECT feature, target_recompra_90d = 1 AS positive,
           rank() OVER (PARTITION BY feature ORDER BY x)
               + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS mean_rank
    FROM (UNPIVOT labelled_examples
          ON valor_total_venda, quantidade_total_itens, valor_parcela, numero_parcela
          INTO NAME feature VALUE x)
)
SELECT feature, count(*) FILTER (positive) AS positives,
       count(*) FILTER (NOT positive) AS negatives,
       (sum(mean_rank) FILTER (positive) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS roc_auc
FROM unnest(['valor_total_venda', 'quantidade_total_itens', 'valor_parcela', 'numero_parcela'])
     AS names(feature)
LEFT JOIN ranked USING (feature)
GROUP BY feature
