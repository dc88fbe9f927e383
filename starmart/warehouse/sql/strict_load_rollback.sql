-- uses: fato_venda
WITH judged AS (
    SELECT valor_venda_real, id_dim_tempo_venda < 20250701 AS early,
           id_dim_vendedor = -1 OR id_dim_forma_pagamento = -1
               OR coalesce(length(numero_nf), 0) > 50 AS bad
    FROM fato_venda
), attempts AS (
    SELECT attempt, bad, valor_venda_real,
           [early AND NOT bad, bad IS NOT NULL, NOT bad][attempt] AS in_batch,
           NOT bad AND [early, early OR NOT bool_or(bad) OVER (), true][attempt] AS is_stored
    FROM (VALUES (1), (2), (3)) AS numbers(attempt)
    LEFT JOIN judged ON true
)
SELECT attempt, count(*) FILTER (in_batch) AS batch_rows,
       count(*) FILTER (in_batch AND bad) AS bad_rows,
       CASE WHEN bad_rows > 0 THEN 'rolled_back' ELSE 'committed' END AS outcome,
       count(*) FILTER (is_stored) AS stored_rows,
       coalesce(sum(valor_venda_real) FILTER (is_stored), 0) AS stored_amount
FROM attempts
GROUP BY attempt
