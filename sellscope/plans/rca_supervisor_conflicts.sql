-- Representatives reported under two or more supervisors in a month.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY LINE_ID ORDER BY LOADED_AT DESC) AS rn FROM sell_out
    ) r WHERE rn = 1
),
cal AS (SELECT * FROM cur WHERE MES_NUM BETWEEN 1 AND 12)
, per AS (
    SELECT CODIGO_RCA, ANO, MES_NUM, CODIGO_SUPERVISOR, count(*) AS LINHAS FROM cal
    WHERE CODIGO_RCA IS NOT NULL AND CODIGO_SUPERVISOR IS NOT NULL GROUP BY ALL
)
SELECT CODIGO_RCA, ANO, MES_NUM, CODIGO_SUPERVISOR, LINHAS FROM (
    SELECT *, count(*) OVER (PARTITION BY CODIGO_RCA, ANO, MES_NUM) AS n FROM per
) r WHERE n >= 2
