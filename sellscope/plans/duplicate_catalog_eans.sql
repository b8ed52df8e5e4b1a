-- Barcodes listed in two or more catalog rows.
SELECT EAN_REGULAR, count(*) AS LINHAS, count(DISTINCT SOURCE_FILE) AS ARQUIVOS, count(DISTINCT BU) AS BUS,
       count(DISTINCT PPA) AS PPAS, count(DISTINCT BU) > 1 OR count(DISTINCT PPA) > 1 AS CONFLITO
FROM product_catalog WHERE EAN_REGULAR IS NOT NULL
GROUP BY EAN_REGULAR HAVING count(*) >= 2
