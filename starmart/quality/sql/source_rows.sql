-- The rows of all eleven source tables side by side.
SELECT 'forma_pagamento' AS source_table, * FROM forma_pagamento
UNION ALL BY NAME SELECT 'situacao_titulo' AS source_table, * FROM situacao_titulo
UNION ALL BY NAME SELECT 'categoria' AS source_table, * FROM categoria
UNION ALL BY NAME SELECT 'pessoa_fisica' AS source_table, * FROM pessoa_fisica
UNION ALL BY NAME SELECT 'pessoa_juridica' AS source_table, * FROM pessoa_juridica
UNION ALL BY NAME SELECT 'produto' AS source_table, * FROM produto
UNION ALL BY NAME SELECT 'nota_fiscal' AS source_table, * FROM nota_fiscal
UNION ALL BY NAME SELECT 'item_nota_fiscal' AS source_table, * FROM item_nota_fiscal
UNION ALL BY NAME SELECT 'parcela' AS source_table, * FROM parcela
UNION ALL BY NAME SELECT 'conta_receber' AS source_table, * FROM conta_receber
UNION ALL BY NAME SELECT 'conta_pagar' AS source_table, * FROM conta_pagar
