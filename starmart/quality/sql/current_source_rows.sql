-- uses: source_rows
SELECT * FROM source_rows
QUALIFY row_number() OVER (PARTITION BY source_table, id ORDER BY gravado_em DESC) = 1
