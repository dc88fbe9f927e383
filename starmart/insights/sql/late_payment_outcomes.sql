-- uses: dated_receivables
SELECT id_dim_conta_receber, id_dim_cliente,
       coalesce(data_recebimento > data_vencimento, true)::INT AS late
FROM dated_receivables
WHERE data_vencimento BETWEEN DATE '2025-01-01' AND DATE '2025-11-30'
