-- uses: suppliers_by_run
SELECT * EXCLUDE (run) FROM suppliers_by_run WHERE run = 2
