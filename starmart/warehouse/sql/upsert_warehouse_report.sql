-- uses: customers_by_run, sellers_by_run, suppliers_by_run, products_by_run, sales_by_run
-- uses: receivables_by_run, payables_by_run, dim_forma_pagamento, dim_situacao_titulo
WITH delivered AS (
    SELECT 'dim_cliente' AS table_name, id_dim_cliente::TEXT AS row_key, * FROM customers_by_run
    UNION ALL BY NAME
    SELECT 'dim_vendedor' AS table_name, id_dim_vendedor::TEXT AS row_key, * FROM sellers_by_run
    UNION ALL BY NAME
    SELECT 'dim_fornecedor' AS table_name, id_dim_fornecedor::TEXT AS row_key, *
    FROM suppliers_by_run
    UNION ALL BY NAME
    SELECT 'dim_forma_pagamento' AS table_name, id_dim_forma_pagamento::TEXT AS row_key,
           unnest([1, 2]) AS run
    FROM dim_forma_pagamento
    UNION ALL BY NAME
    SELECT 'dim_situacao_titulo' AS table_name, id_dim_situacao::TEXT AS row_key,
           unnest([1, 2]) AS run
    FROM dim_situacao_titulo
    UNION ALL BY NAME
    SELECT 'dim_produto' AS table_name, id_dim_produto::TEXT AS row_key, * FROM products_by_run
    UNION ALL BY NAME
    SELECT 'fato_venda' AS table_name, chave_negocio AS row_key, * FROM sales_by_run
    UNION ALL BY NAME
    SELECT 'fato_contas_receber' AS table_name, id_dim_conta_receber::TEXT AS row_key, *
    FROM receivables_by_run
    UNION ALL BY NAME
    SELECT 'fato_contas_pagar' AS table_name, id_dim_conta_pagar::TEXT AS row_key, *
    FROM payables_by_run
), variants AS (
    SELECT * EXCLUDE (run), sum(run) AS runs FROM delivered GROUP BY ALL
), per_key AS (
    SELECT table_name, row_key, sum(runs) AS runs, count(*) AS variants FROM variants GROUP BY ALL
)
SELECT table_name,
       count(*) FILTER (runs <> 2) AS rows_before,
       count(*) FILTER (runs = 2) AS inserted,
       count(*) FILTER (variants = 2) AS updated,
       count(*) FILTER (runs = 3 AND variants = 1) AS unchanged,
       count(*) FILTER (runs = 1) AS kept,
       count(row_key) AS rows_after
FROM unnest(['dim_cliente', 'dim_vendedor', 'dim_fornecedor', 'dim_forma_pagamento',
             'dim_situacao_titulo', 'dim_produto', 'fato_venda', 'fato_contas_receber',
             'fato_contas_pagar']) AS names(table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
