-- uses: label_recompra_90d, label_recompra_90d_by_sale
WITH labelled AS (
    SELECT 'row' AS grain, proxima_compra, target_recompra_90d FROM label_recompra_90d
    UNION ALL
    SELECT 'sale', proxima_compra, target_recompra_90d FROM label_recompra_90d_by_sale
), counted AS (
    SELECT g.grain, scope, class AS target_recompra_90d,
           (SELECT count(*) FROM labelled l
            WHERE l.grain = g.grain AND l.target_recompra_90d = class
              AND (scope = 'all' OR proxima_compra IS NOT NULL)) AS row_count
    FROM (VALUES ('row'), ('sale')) g(grain), (VALUES ('all'), ('model')) s(scope),
         (VALUES (0), (1)) c(class)
)
SELECT *, row_count / nullif(sum(row_count) OVER (PARTITION BY grain, scope), 0) AS share
FROM counted
