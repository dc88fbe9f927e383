-- uses: current_receivables, current_payables, fato_contas_receber, fato_contas_pagar
-- uses: dim_situacao_titulo, dim_cliente, dim_tempo
SELECT 'conta_receber' AS source_table, r.id,
       CASE WHEN p.id IS NULL THEN 'no_installment'
            WHEN n.id IS NULL THEN 'no_invoice'
            WHEN s.id_dim_situacao IS NULL THEN 'unknown_status'
            WHEN c.id_dim_cliente IS NULL THEN 'unknown_customer'
            ELSE 'bad_due_date' END AS reason,
       r.valor_atual
FROM current_receivables r
LEFT JOIN parcela p ON p.id = r.id_parcela
LEFT JOIN nota_fiscal n ON n.id = p.id_nota_fiscal
LEFT JOIN dim_situacao_titulo s ON s.id_dim_situacao = r.id_situacao
LEFT JOIN dim_cliente c ON c.id_dim_cliente = n.id_cliente
WHERE r.id NOT IN (SELECT id_dim_conta_receber FROM fato_contas_receber)
UNION ALL
SELECT 'conta_pagar', p.id,
       CASE WHEN s.id_dim_situacao IS NULL THEN 'unknown_status'
            WHEN due.data IS NULL THEN 'bad_due_date'
            ELSE 'bad_issue_date' END,
       p.valor_atual
FROM current_payables p
LEFT JOIN dim_situacao_titulo s ON s.id_dim_situacao = p.id_situacao
LEFT JOIN dim_tempo due ON due.data = p.vencimento
WHERE p.id NOT IN (SELECT id_dim_conta_pagar FROM fato_contas_pagar)
