-- uses: current_payables
SELECT id, min(id) OVER bill AS first_id, count(*) OVER bill AS copies,
       count(data_pagamento) OVER bill AS paid_copies, valor_original
FROM (SELECT *, regexp_replace(lower(documento), '[\s\v\x85\pZ]', '', 'g') AS folded
      FROM current_payables)
WHERE valor_original IS NOT NULL AND vencimento IS NOT NULL AND folded <> ''
WINDOW bill AS (PARTITION BY valor_original, vencimento, folded)
QUALIFY copies > 1
