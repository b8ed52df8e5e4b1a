-- Focus items with no sale of the barcode or its alternates in a month.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY LINE_ID ORDER BY LOADED_AT DESC) AS rn FROM sell_out
    ) r WHERE rn = 1
),
cal AS (SELECT * FROM cur WHERE MES_NUM BETWEEN 1 AND 12)
, rows AS (
    SELECT BU, regexp_replace(EAN_REGULAR, '^\s+|\s+$', '', 'g') AS EAN, regexp_replace(OUTROS_EANS_VALIDOS, '^\s+|\s+$', '', 'g') AS alt FROM focus_skus
), items AS (SELECT DISTINCT BU, EAN FROM rows WHERE BU IS NOT NULL AND EAN IS NOT NULL),
codes AS (
    SELECT DISTINCT BU, EAN, EAN AS code FROM rows WHERE BU IS NOT NULL AND EAN IS NOT NULL
    UNION SELECT DISTINCT BU, EAN, alt FROM rows WHERE BU IS NOT NULL AND EAN IS NOT NULL AND alt IS NOT NULL
), months AS (SELECT DISTINCT ANO, MES_NUM FROM cal),
sold AS (SELECT DISTINCT regexp_replace(EAN_REGULAR, '^\s+|\s+$', '', 'g') AS code, ANO, MES_NUM FROM cal)
SELECT i.BU, i.EAN AS EAN_REGULAR, m.ANO, m.MES_NUM FROM items i CROSS JOIN months m
WHERE NOT EXISTS (SELECT 1 FROM codes c JOIN sold s ON s.code = c.code
                  WHERE c.BU = i.BU AND c.EAN = i.EAN AND s.ANO = m.ANO AND s.MES_NUM = m.MES_NUM)
