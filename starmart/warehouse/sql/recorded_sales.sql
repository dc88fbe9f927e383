-- The sales fact, with the time from which an extract sees each row.
-- uses: dated_lines, dim_produto, dim_cliente
SELECT * REPLACE (CASE WHEN id_dim_vendedor IN (SELECT id FROM pessoa_fisica) THEN id_dim_vendedor
                       ELSE -1 END AS id_dim_vendedor)
FROM dated_lines
SEMI JOIN dim_produto USING (id_dim_produto)
SEMI JOIN dim_cliente USING (id_dim_cliente)
