-- uses: dim_tempo, dim_cliente, dim_vendedor, dim_fornecedor, dim_forma_pagamento, dim_produto
-- uses: dim_situacao_titulo, fato_venda, fato_contas_receber, fato_contas_pagar, slice_analitico
SELECT 'fato_venda' AS table_name, count(*) AS row_count, sum(valor_venda_real) AS amount
FROM fato_venda
UNION ALL SELECT 'fato_contas_receber', count(*), sum(valor_atual) FROM fato_contas_receber
UNION ALL SELECT 'fato_contas_pagar', count(*), sum(valor_atual) FROM fato_contas_pagar
UNION ALL SELECT 'slice_analitico', count(*), sum(valor_parcela) FROM slice_analitico
UNION ALL SELECT 'dim_tempo', count(*), NULL FROM dim_tempo
UNION ALL SELECT 'dim_cliente', count(*), NULL FROM dim_cliente
UNION ALL SELECT 'dim_vendedor', count(*), NULL FROM dim_vendedor
UNION ALL SELECT 'dim_fornecedor', count(*), NULL FROM dim_fornecedor
UNION ALL SELECT 'dim_forma_pagamento', count(*), NULL FROM dim_forma_pagamento
UNION ALL SELECT 'dim_situacao_titulo', count(*), NULL FROM dim_situacao_titulo
UNION ALL SELECT 'dim_produto', count(*), NULL FROM dim_produto
