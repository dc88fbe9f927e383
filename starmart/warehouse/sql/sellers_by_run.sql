-- uses: people_by_run
SELECT run, id AS id_dim_vendedor,
       coalesce(regexp_replace(nome, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), 'None')
           AS nome_vendedor,
       coalesce(regexp_replace(cpf, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), 'None')
           AS cpf
FROM people_by_run
