-- One alert per distinct row that arrived at or after its month's close.
WITH v AS (
    SELECT DISTINCT LINE_ID, LOADED_AT, ANO, MES_NUM, (make_timestamptz(CAST(ANO AS BIGINT), CAST(MES_NUM AS BIGINT), 1, 0, 0, 0, 'UTC') + INTERVAL 1 MONTH + INTERVAL 40 DAY) AS deadline
    FROM sell_out WHERE MES_NUM BETWEEN 1 AND 12
)
SELECT LINE_ID, LOADED_AT, ANO, MES_NUM,
       CAST(floor((epoch_us(LOADED_AT) - epoch_us(deadline)) / 86400000000) AS BIGINT) AS DIAS_ATRASO
FROM v WHERE LOADED_AT >= deadline
