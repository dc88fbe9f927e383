-- uses: warehouse_rows
WITH declared(table_name, column_name, dimension) AS (
    VALUES ('dim_produto', 'id_fornecedor', 'dim_fornecedor'),
           ('fato_venda', 'id_dim_produto', 'dim_produto'),
           ('fato_venda', 'id_dim_cliente', 'dim_cliente'),
           ('fato_venda', 'id_dim_vendedor', 'dim_vendedor'),
           ('fato_venda', 'id_dim_forma_pagamento', 'dim_forma_pagamento'),
           ('fato_venda', 'id_dim_tempo_venda', 'dim_tempo'),
           ('fato_contas_pagar', 'id_dim_situacao', 'dim_situacao_titulo'),
           ('fato_contas_pagar', 'id_dim_forma_pagamento', 'dim_forma_pagamento'),
           ('fato_contas_pagar', 'id_dim_tempo_emissao', 'dim_tempo'),
           ('fato_contas_pagar', 'id_dim_tempo_vencimento', 'dim_tempo'),
           ('fato_contas_pagar', 'id_dim_tempo_pagamento', 'dim_tempo'),
           ('fato_contas_receber', 'id_dim_situacao', 'dim_situacao_titulo'),
           ('fato_contas_receber', 'id_dim_forma_pagamento', 'dim_forma_pagamento'),
           ('fato_contas_receber', 'id_dim_cliente', 'dim_cliente'),
           ('fato_contas_receber', 'id_dim_tempo_vencimento', 'dim_tempo'),
           ('fato_contas_receber', 'id_dim_tempo_recebimento', 'dim_tempo')
), cells AS (
    UNPIVOT (SELECT table_name, COLUMNS('^id_')::TEXT FROM warehouse_rows)
    ON COLUMNS('^id_') INTO NAME column_name VALUE used
)
SELECT d.table_name, d.column_name, count(used) AS checked_rows,
       count(used) FILTER (m.row_key IS NULL) AS violating_rows,
       count(DISTINCT used) FILTER (m.row_key IS NULL) AS missing_keys
FROM declared d
LEFT JOIN cells USING (table_name, column_name)
LEFT JOIN warehouse_rows m ON m.table_name = d.dimension AND m.row_key = used
GROUP BY ALL
