-- uses: product_versions
SELECT * FROM product_versions
QUALIFY row_number() OVER (PARTITION BY id_dim_produto ORDER BY gravado_em DESC) = 1
