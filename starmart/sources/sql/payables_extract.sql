-- uses: current_payables
SELECT id AS id_conta_pagar, id_situacao, valor_original, valor_atual, emissao AS data_emissao,
       vencimento AS data_vencimento, data_pagamento, documento, id_forma_pagamento,
       descricao AS descricao_pagamento
FROM current_payables
