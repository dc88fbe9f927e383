-- The rows of all ten warehouse tables side by side.
-- uses: dim_tempo, dim_cliente, dim_vendedor, dim_fornecedor, dim_forma_pagamento, dim_produto
-- uses: dim_situacao_titulo, fato_venda, fato_contas_receber, fato_contas_pagar
SELECT 'dim_tempo' AS table_name, id_dim_tempo::TEXT AS row_key, *
FROM dim_tempo
UNION ALL BY NAME
SELECT 'dim_cliente' AS table_name, id_dim_cliente::TEXT AS row_key, *
FROM dim_cliente
UNION ALL BY NAME
SELECT 'dim_vendedor' AS table_name, id_dim_vendedor::TEXT AS row_key, *
FROM dim_vendedor
UNION ALL BY NAME
SELECT 'dim_fornecedor' AS table_name, id_dim_fornecedor::TEXT AS row_key, *
FROM dim_fornecedor
UNION ALL BY NAME
SELECT 'dim_forma_pagamento' AS table_name, id_dim_forma_pagamento::TEXT AS row_key, *
FROM dim_forma_pagamento
UNION ALL BY NAME
SELECT 'dim_situacao_titulo' AS table_name, id_dim_situacao::TEXT AS row_key, *
FROM dim_situacao_titulo
UNION ALL BY NAME
SELECT 'dim_produto' AS table_name, id_dim_produto::TEXT AS row_key, *
FROM dim_produto
UNION ALL BY NAME
SELECT 'fato_venda' AS table_name, chave_negocio::TEXT AS row_key, *
FROM fato_venda
UNION ALL BY NAME
SELECT 'fato_contas_receber' AS table_name, id_dim_conta_receber::TEXT AS row_key, *
FROM fato_contas_receber
UNION ALL BY NAME
SELECT 'fato_contas_pagar' AS table_name, id_dim_conta_pagar::TEXT AS row_key, *
FROM fato_contas_pagar
