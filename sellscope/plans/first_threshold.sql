-- Activation minimum per BU: its first listed value after casting.
WITH mins AS (
    SELECT BU, META_POSITIVADA FROM (
        SELECT BU, coalesce(CAST(trunc(VALO_MINIMO_PARA_CONSIDERAR_POSITIVADA) AS BIGINT), 0) AS META_POSITIVADA,
               row_number() OVER (PARTITION BY BU ORDER BY SOURCE_ROW) AS rn
        FROM activation_minimums WHERE BU IS NOT NULL
    ) r WHERE rn = 1
)
SELECT BU, META_POSITIVADA FROM mins
