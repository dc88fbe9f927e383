-- uses: warehouse_rows
WITH limits(column_name, max_length) AS (
    VALUES ('cliente', 255), ('tipo_cliente', 10), ('nome_vendedor', 255), ('cpf', 14),
           ('fornecedor', 255), ('cnpj_fornecedor', 20), ('descricao_forma_pagamento', 100),
           ('situacao_titulo', 100), ('categoria', 100), ('descricao_produto', 255),
           ('chave_negocio', 100), ('numero_nf', 50), ('documento', 100)
), lengths AS (
    UNPIVOT (SELECT table_name, row_key, length(COLUMNS(* EXCLUDE (table_name, row_key))::TEXT)::INT
             FROM warehouse_rows)
    ON COLUMNS(* EXCLUDE (table_name, row_key)) INTO NAME column_name VALUE actual_length
)
SELECT table_name, column_name, row_key, actual_length, max_length
FROM lengths JOIN limits USING (column_name)
WHERE actual_length > max_length
