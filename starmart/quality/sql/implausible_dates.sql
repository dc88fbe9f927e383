-- uses: current_source_rows
SELECT *, year(dated) BETWEEN 2010 AND 2030 AS in_calendar
FROM (UNPIVOT (SELECT source_table, id, gravado_em::DATE AS recorded_on,
                      COLUMNS('^(data_|emissao)')::DATE
               FROM current_source_rows)
      ON data_venda, data_recebimento, emissao, data_pagamento INTO NAME column_name VALUE dated)
WHERE dated > recorded_on OR dated < recorded_on - 730
