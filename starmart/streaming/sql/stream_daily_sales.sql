SELECT n.data_venda::DATE AS data_venda,
       CASE WHEN id_forma_pagto IN (SELECT id FROM forma_pagamento) THEN id_forma_pagto ELSE -1 END
           AS id_dim_forma_pagamento,
       count(*) AS invoice_count, coalesce(sum(valor), 0) AS amount,
       count(*) FILTER (gravado_em::DATE > n.data_venda::DATE) AS late_invoices
FROM nota_fiscal n
WHERE n.data_venda::DATE BETWEEN DATE '2010-01-01' AND DATE '2030-12-31'
GROUP BY 1, 2
