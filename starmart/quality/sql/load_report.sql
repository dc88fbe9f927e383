-- uses: source_rows, warehouse_totals
WITH feeds(table_name, source_table) AS (
    VALUES ('dim_cliente', 'pessoa_fisica'), ('dim_cliente', 'pessoa_juridica'),
           ('dim_vendedor', 'pessoa_fisica'), ('dim_fornecedor', 'pessoa_juridica'),
           ('dim_forma_pagamento', 'forma_pagamento'), ('dim_situacao_titulo', 'situacao_titulo'),
           ('dim_produto', 'produto'), ('fato_venda', 'item_nota_fiscal'),
           ('fato_contas_receber', 'conta_receber'), ('fato_contas_pagar', 'conta_pagar')
), counted AS (
    SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS all_rows, count(id) AS different,
           count(DISTINCT source_table || id) AS ids
    FROM feeds
    LEFT JOIN (SELECT *, count(*) AS copies FROM source_rows GROUP BY ALL) USING (source_table)
    GROUP BY table_name
)
SELECT table_name, all_rows AS source_rows, all_rows - different AS repeated_rows,
       different - ids AS superseded_rows, ids - row_count AS dropped_rows, row_count AS loaded_rows
FROM counted JOIN warehouse_totals USING (table_name)
