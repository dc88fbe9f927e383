-- Every version of a payable that passes the integrity rules.
-- uses: dim_tempo
SELECT DISTINCT p.id AS id_dim_conta_pagar, p.id_situacao AS id_dim_situacao,
       CASE WHEN p.id_forma_pagamento IN (SELECT id FROM forma_pagamento) THEN p.id_forma_pagamento
            ELSE -1 END AS id_dim_forma_pagamento,
       issued.id_dim_tempo AS id_dim_tempo_emissao, due.id_dim_tempo AS id_dim_tempo_vencimento,
       paid.id_dim_tempo AS id_dim_tempo_pagamento, p.valor_original, p.valor_atual, p.documento,
       p.descricao AS descricao_pagamento, p.gravado_em
FROM conta_pagar p
JOIN dim_tempo issued ON issued.data = p.emissao
JOIN dim_tempo due ON due.data = p.vencimento
LEFT JOIN dim_tempo paid ON paid.data = p.data_pagamento::DATE
WHERE p.id_situacao IN (SELECT id FROM situacao_titulo)
