-- uses: labelled_examples
WITH sides AS (
    SELECT true AS in_store, [tipo_cliente, situacao_titulo, descricao_forma_pagamento] AS texts
    FROM labelled_examples
    UNION ALL
    SELECT false, [tipo_cliente, situacao_titulo, descricao_forma_pagamento]
    FROM (SELECT DISTINCT * FROM pedido_previsao)
), counted AS (
    SELECT feature, feature_value, count(*) FILTER (in_store) AS store_rows,
           count(*) FILTER (NOT in_store) AS request_rows
    FROM (SELECT in_store, unnest(texts) AS feature_value,
                 unnest(['tipo_cliente', 'situacao_titulo', 'descricao_forma_pagamento']) AS feature
          FROM sides)
    GROUP BY ALL
)
SELECT *, store_rows / greatest((SELECT count(*) FROM sides WHERE in_store), 1) AS store_share,
       request_rows / greatest((SELECT count(*) FROM sides WHERE NOT in_store), 1) AS request_share,
       store_rows = 0 AS unseen
FROM counted
