-- uses: current_source_rows
WITH required(source_table, column_name) AS (
    SELECT 'nota_fiscal', unnest(['id_cliente', 'id_vendedor', 'id_forma_pagto', 'data_venda'])
    UNION ALL SELECT 'item_nota_fiscal', 'id_produto'
    UNION ALL SELECT 'conta_receber', unnest(['id_situacao', 'id_forma_pagamento', 'vencimento'])
    UNION ALL
    SELECT 'conta_pagar', unnest(['id_situacao', 'id_forma_pagamento', 'emissao', 'vencimento'])
), cells AS (
    UNPIVOT (SELECT source_table, id, COLUMNS(* EXCLUDE (source_table, id)) IS NULL
             FROM current_source_rows)
    ON COLUMNS(* EXCLUDE (source_table, id)) INTO NAME column_name VALUE is_null
)
SELECT source_table, column_name, count(id) AS checked_rows, count(*) FILTER (is_null) AS null_rows,
       coalesce(avg(is_null::INT), 0) AS null_share, min(id) FILTER (is_null) AS first_id
FROM required LEFT JOIN cells USING (source_table, column_name)
GROUP BY ALL
