-- uses: customers_by_run
SELECT * EXCLUDE (run) FROM customers_by_run WHERE run = 2
