-- uses: sellers_by_run
SELECT * EXCLUDE (run) FROM sellers_by_run WHERE run = 2
