-- The earlier load, and each id's last valid version among the changes since.
-- uses: payables_by_run, payable_versions
SELECT * FROM payables_by_run WHERE run = 1
UNION ALL
SELECT 2, * EXCLUDE (gravado_em) FROM payable_versions WHERE gravado_em >= TIMESTAMP '2025-07-01'
QUALIFY row_number() OVER (PARTITION BY id_dim_conta_pagar ORDER BY gravado_em DESC) = 1
