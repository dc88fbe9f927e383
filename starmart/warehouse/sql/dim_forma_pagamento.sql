SELECT DISTINCT id AS id_dim_forma_pagamento,
       coalesce(regexp_replace(descricao, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), 'None')
           AS descricao_forma_pagamento
FROM forma_pagamento
