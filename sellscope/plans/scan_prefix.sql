-- Per folder and prefix, the files a programme source would read.
WITH f AS (
    SELECT regexp_extract(PATH, '^(.*/)', 1) AS PASTA, regexp_extract(PATH, '[^/]*$', 0) AS ARQUIVO FROM workbook_files
), p AS (SELECT * FROM (VALUES ('Base_'), ('Programa_'), ('Padrão_de_Vendas')) t(PREFIXO))
SELECT f.PASTA, p.PREFIXO, f.ARQUIVO FROM f CROSS JOIN p
WHERE starts_with(f.ARQUIVO, p.PREFIXO) AND ends_with(f.ARQUIVO, '.xlsx')
