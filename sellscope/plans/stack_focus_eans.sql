-- Distinct trimmed focus barcodes, main and alternate.
WITH focus AS (
    SELECT DISTINCT v AS k FROM (
        SELECT regexp_replace(EAN_REGULAR, '^\s+|\s+$', '', 'g') AS v FROM focus_skus
        UNION ALL
        SELECT regexp_replace(OUTROS_EANS_VALIDOS, '^\s+|\s+$', '', 'g') FROM focus_skus
    ) u
)
SELECT k AS EAN FROM focus
