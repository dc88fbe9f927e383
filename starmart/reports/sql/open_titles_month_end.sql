WITH month_ends AS (
    SELECT unnest(['conta_receber', 'conta_pagar']) AS source_table, last_day(day) AS month_end
    FROM generate_series(DATE '2021-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS months(day)
), versions AS (
    SELECT 'conta_receber' AS source_table, id, gravado_em, valor_atual, vencimento::DATE AS due,
           data_recebimento IS NULL AS is_open
    FROM conta_receber
    UNION ALL
    SELECT 'conta_pagar', id, gravado_em, valor_atual, vencimento, data_pagamento IS NULL
    FROM conta_pagar
), books AS (
    SELECT m.*, v.* EXCLUDE (source_table)
    FROM month_ends m
    LEFT JOIN versions v ON v.source_table = m.source_table AND v.gravado_em::DATE <= m.month_end
    QUALIFY row_number() OVER (
        PARTITION BY m.source_table, month_end, id ORDER BY gravado_em DESC) = 1
)
SELECT source_table, month_end, count(*) FILTER (is_open) AS open_titles,
       coalesce(sum(valor_atual) FILTER (is_open), 0) AS open_amount,
       count(*) FILTER (is_open AND due < month_end) AS overdue_titles,
       coalesce(sum(valor_atual) FILTER (is_open AND due < month_end), 0) AS overdue_amount
FROM books
GROUP BY ALL
