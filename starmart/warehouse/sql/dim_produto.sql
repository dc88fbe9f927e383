-- uses: products_by_run
SELECT * EXCLUDE (run) FROM products_by_run WHERE run = 2
