-- Lines of invoices dated in the calendar, before products, customers and sellers are checked.
-- uses: dim_tempo
SELECT n.id || '_' || i.id AS chave_negocio, i.id_produto AS id_dim_produto,
       n.id_cliente AS id_dim_cliente, n.id_vendedor AS id_dim_vendedor,
       CASE WHEN n.id_forma_pagto IN (SELECT id FROM forma_pagamento) THEN n.id_forma_pagto
            ELSE -1 END AS id_dim_forma_pagamento,
       t.id_dim_tempo AS id_dim_tempo_venda, n.numero_nf, n.valor AS valor_total_nf,
       i.quantidade, i.valor_unitario, i.valor_venda_real,
       greatest(n.gravado_em, i.gravado_em) AS gravado_em
FROM item_nota_fiscal i
JOIN nota_fiscal n ON n.id = i.id_nota_fiscal
JOIN dim_tempo t ON t.data = n.data_venda::DATE
