-- uses: dim_tempo, fato_contas_receber, fato_contas_pagar
SELECT *, sum(cash_in - cash_out) OVER (ORDER BY data) AS balance
FROM (SELECT data,
             (SELECT coalesce(sum(valor_original), 0) FROM fato_contas_receber
              WHERE id_dim_tempo_vencimento = id_dim_tempo) AS due_in,
             (SELECT coalesce(sum(valor_original), 0) FROM fato_contas_pagar
              WHERE id_dim_tempo_vencimento = id_dim_tempo) AS due_out,
             (SELECT coalesce(sum(valor_atual), 0) FROM fato_contas_receber
              WHERE id_dim_tempo_recebimento = id_dim_tempo) AS cash_in,
             (SELECT coalesce(sum(valor_atual), 0) FROM fato_contas_pagar
              WHERE id_dim_tempo_pagamento = id_dim_tempo) AS cash_out
      FROM dim_tempo)
