-- uses: current_receivables
SELECT r.id AS id_conta_receber, r.id_situacao, r.id_forma_pagamento, n.id_cliente,
       r.valor_original, r.valor_atual, p.valor AS valor_parcela,
       r.vencimento::DATE AS data_vencimento, r.data_recebimento::DATE AS data_recebimento,
       p.numero AS numero_parcela, n.numero_nf
FROM current_receivables r
JOIN parcela p ON p.id = r.id_parcela
JOIN nota_fiscal n ON n.id = p.id_nota_fiscal
