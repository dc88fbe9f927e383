-- uses: receivable_versions, dim_cliente
SELECT * EXCLUDE (linked_at) FROM receivable_versions SEMI JOIN dim_cliente USING (id_dim_cliente)
QUALIFY row_number() OVER (PARTITION BY id_dim_conta_receber ORDER BY gravado_em DESC) = 1
