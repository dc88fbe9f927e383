SELECT strftime(data, '%Y%m%d')::INT AS id_dim_tempo, data::DATE AS data, year(data)::INT AS ano,
       month(data)::INT AS mes, day(data)::INT AS dia, quarter(data)::INT AS trimestre
FROM generate_series(DATE '2010-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days(data)
