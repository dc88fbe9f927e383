-- uses: labelled_examples
WITH vocabularies AS (
    SELECT coalesce(list_sort(list(DISTINCT tipo_cliente)), []) AS kinds,
           coalesce(list_sort(list(DISTINCT situacao_titulo)), []) AS statuses,
           coalesce(list_sort(list(DISTINCT descricao_forma_pagamento)), []) AS methods
    FROM labelled_examples
), requests AS (
    SELECT DISTINCT id,
           [valor_total_venda, quantidade_total_itens, valor_parcela, numero_parcela] AS numbers,
           [regexp_replace(x, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
            FOR x IN [tipo_cliente, situacao_titulo, descricao_forma_pagamento]] AS texts
    FROM pedido_previsao
), encoded AS (
    SELECT id, numbers,
           [(x IS NOT DISTINCT FROM upper(texts[1][1]) || lower(texts[1][2:]))::INT FOR x IN kinds]
           || [(x IS NOT DISTINCT FROM texts[2])::INT FOR x IN statuses]
           || [(x IS NOT DISTINCT FROM texts[3])::INT FOR x IN methods] AS flags
    FROM requests, vocabularies
)
SELECT id,
       CASE WHEN len([x FOR x IN numbers IF isfinite(x)]) = 4 THEN numbers || flags::DOUBLE[] END
           AS features,
       (3 - coalesce(list_sum(flags), 0))::INT AS unknown_values
FROM encoded
