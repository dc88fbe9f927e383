-- uses: warehouse_totals
SELECT table_name, CASE WHEN attempt = 1 THEN row_count ELSE 0 END AS rows_after_stop,
       row_count AS rows_final, attempt AS committed_in
FROM (SELECT *, CASE WHEN table_name LIKE 'dim%' OR table_name = 'fato_venda' THEN 1 ELSE 2 END
                    AS attempt
      FROM warehouse_totals)
