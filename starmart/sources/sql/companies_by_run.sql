-- uses: extract_days
SELECT * FROM pessoa_juridica JOIN extract_days ON gravado_em < cutoff
QUALIFY row_number() OVER (PARTITION BY run, id ORDER BY gravado_em DESC) = 1
