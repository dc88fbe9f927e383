-- Every version of a receivable that passes the integrity rules, its customer aside.
-- uses: dim_tempo
SELECT DISTINCT r.id AS id_dim_conta_receber, r.id_situacao AS id_dim_situacao,
       CASE WHEN r.id_forma_pagamento IN (SELECT id FROM forma_pagamento) THEN r.id_forma_pagamento
            ELSE -1 END AS id_dim_forma_pagamento,
       n.id_cliente AS id_dim_cliente, due.id_dim_tempo AS id_dim_tempo_vencimento,
       received.id_dim_tempo AS id_dim_tempo_recebimento, p.valor AS valor_parcela,
       r.valor_original, r.valor_atual, p.numero AS numero_parcela, n.numero_nf, r.gravado_em,
       greatest(p.gravado_em, n.gravado_em) AS linked_at
FROM conta_receber r
JOIN parcela p ON p.id = r.id_parcela
JOIN nota_fiscal n ON n.id = p.id_nota_fiscal
JOIN dim_tempo due ON due.data = r.vencimento::DATE
LEFT JOIN dim_tempo received ON received.data = r.data_recebimento::DATE
WHERE r.id_situacao IN (SELECT id FROM situacao_titulo)
