-- uses: customers_by_run
SELECT * EXCLUDE (runs),
       CASE WHEN count(*) OVER same_key = 2 THEN 'updated'
            ELSE ['kept', 'inserted', 'unchanged'][runs] END AS action
FROM (SELECT * EXCLUDE (run), sum(run)::INT AS runs FROM customers_by_run GROUP BY ALL)
WINDOW same_key AS (PARTITION BY id_dim_cliente)
QUALIFY runs = max(runs) OVER same_key
