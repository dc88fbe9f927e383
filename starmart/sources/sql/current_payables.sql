SELECT * FROM conta_pagar
QUALIFY row_number() OVER (PARTITION BY id ORDER BY gravado_em DESC) = 1
