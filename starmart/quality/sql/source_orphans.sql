-- uses: current_source_rows
WITH targets(column_name, source_table) AS (
    VALUES ('id_fornecedor', 'pessoa_juridica'), ('id_categoria', 'categoria'),
           ('id_cliente', 'pessoa_fisica'), ('id_cliente', 'pessoa_juridica'),
           ('id_vendedor', 'pessoa_fisica'), ('id_forma_pagto', 'forma_pagamento'),
           ('id_nota_fiscal', 'nota_fiscal'), ('id_produto', 'produto'), ('id_parcela', 'parcela'),
           ('id_situacao', 'situacao_titulo'), ('id_forma_pagamento', 'forma_pagamento')
), known AS (
    SELECT column_name, id AS missing_id FROM targets JOIN current_source_rows USING (source_table)
), links AS (
    UNPIVOT (SELECT source_table, id, COLUMNS('^id_') FROM current_source_rows)
    ON COLUMNS('^id_') INTO NAME column_name VALUE missing_id
)
SELECT source_table, column_name, missing_id, count(*) AS row_count, min(id) AS first_id
FROM links ANTI JOIN known USING (column_name, missing_id)
GROUP BY ALL
