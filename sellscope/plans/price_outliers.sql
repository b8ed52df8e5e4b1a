-- Lines whose unit price is far from the barcode's median price.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY LINE_ID ORDER BY LOADED_AT DESC) AS rn FROM sell_out
    ) r WHERE rn = 1
)
, l AS (
    SELECT LINE_ID, EAN_REGULAR, CAST(VLR_VENDA AS DOUBLE) / QUANTIDADE AS PRECO FROM cur
    WHERE EAN_REGULAR IS NOT NULL AND VLR_VENDA > 0 AND QUANTIDADE > 0
), m AS (SELECT EAN_REGULAR, median(PRECO) AS MEDIANA, count(*) AS n FROM l GROUP BY EAN_REGULAR)
SELECT l.LINE_ID, l.EAN_REGULAR, l.PRECO, m.MEDIANA FROM l JOIN m USING (EAN_REGULAR)
WHERE m.n >= 5 AND (l.PRECO > 3 * m.MEDIANA OR l.PRECO < m.MEDIANA / 3)
