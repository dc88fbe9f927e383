-- uses: receivable_versions, current_receivables, dim_cliente
SELECT v.* EXCLUDE (gravado_em, linked_at)
FROM receivable_versions v
SEMI JOIN current_receivables r ON r.id = v.id_dim_conta_receber AND r.gravado_em = v.gravado_em
SEMI JOIN dim_cliente USING (id_dim_cliente)
