-- uses: people_by_run, companies_by_run
SELECT run, id AS id_dim_cliente,
       coalesce(regexp_replace(nome, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), 'None')
           AS cliente,
       tipo_cliente
FROM (SELECT run, id, nome, 'Fisica' AS tipo_cliente FROM people_by_run
      UNION ALL
      SELECT run, id, razao_social, 'Juridica' FROM companies_by_run)
QUALIFY count(*) OVER (PARTITION BY run, id) = 1
