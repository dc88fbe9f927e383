-- uses: recorded_sales
SELECT * EXCLUDE (gravado_em) FROM recorded_sales
