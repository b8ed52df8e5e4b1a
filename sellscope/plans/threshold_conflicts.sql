-- All activation minimums per BU and the one applied.
WITH mins AS (
    SELECT BU, META_POSITIVADA FROM (
        SELECT BU, coalesce(CAST(trunc(VALO_MINIMO_PARA_CONSIDERAR_POSITIVADA) AS BIGINT), 0) AS META_POSITIVADA,
               row_number() OVER (PARTITION BY BU ORDER BY SOURCE_ROW) AS rn
        FROM activation_minimums WHERE BU IS NOT NULL
    ) r WHERE rn = 1
)
SELECT a.BU, count(*) AS LINHAS, count(DISTINCT a.VALO_MINIMO_PARA_CONSIDERAR_POSITIVADA) AS VALORES,
       min(a.VALO_MINIMO_PARA_CONSIDERAR_POSITIVADA) AS MINIMO, max(a.VALO_MINIMO_PARA_CONSIDERAR_POSITIVADA) AS MAXIMO,
       any_value(m.META_POSITIVADA) AS APLICADO
FROM activation_minimums a LEFT JOIN mins m ON m.BU = a.BU
GROUP BY a.BU
