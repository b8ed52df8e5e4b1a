-- Focus barcodes, main or alternate, that no catalog row lists.
WITH cand AS (
    SELECT DISTINCT BU, 'PRINCIPAL' AS PAPEL, regexp_replace(EAN_REGULAR, '^\s+|\s+$', '', 'g') AS EAN FROM focus_skus WHERE EAN_REGULAR IS NOT NULL
    UNION
    SELECT DISTINCT BU, 'ALTERNATIVO', regexp_replace(OUTROS_EANS_VALIDOS, '^\s+|\s+$', '', 'g') FROM focus_skus WHERE OUTROS_EANS_VALIDOS IS NOT NULL
)
SELECT BU, PAPEL, EAN FROM cand
WHERE NOT EXISTS (SELECT 1 FROM product_catalog p WHERE regexp_replace(p.EAN_REGULAR, '^\s+|\s+$', '', 'g') = cand.EAN)
