-- uses: warehouse_totals, labelled_examples
SELECT table_name AS output_name, row_count, amount FROM warehouse_totals
UNION ALL SELECT 'feature_store', count(*), sum(valor_parcela) FROM labelled_examples
UNION ALL SELECT 'model_metrics', 3, NULL
