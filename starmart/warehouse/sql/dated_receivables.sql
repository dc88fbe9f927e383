-- uses: fato_contas_receber
SELECT *, strptime(id_dim_tempo_vencimento::TEXT, '%Y%m%d')::DATE AS data_vencimento,
       strptime(id_dim_tempo_recebimento::TEXT, '%Y%m%d')::DATE AS data_recebimento
FROM fato_contas_receber
