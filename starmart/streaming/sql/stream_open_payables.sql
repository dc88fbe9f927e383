-- uses: current_payables
SELECT date_trunc('month', vencimento)::DATE AS due_month, count(*) AS open_titles,
       coalesce(sum(valor_atual), 0) AS open_amount
FROM current_payables
WHERE data_pagamento IS NULL
GROUP BY ALL
