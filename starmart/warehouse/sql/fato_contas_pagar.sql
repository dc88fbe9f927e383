-- uses: payables_by_run
SELECT * EXCLUDE (run) FROM payables_by_run WHERE run = 2
