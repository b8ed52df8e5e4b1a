-- Every registered store resolved to the top of its chain by walking chain ids.
WITH RECURSIVE stores AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY CNPJ ORDER BY SOURCE_ROW) AS rn FROM store_registry WHERE CNPJ IS NOT NULL
    ) r WHERE rn = 1
), par AS (
    SELECT s.CNPJ AS v, CASE WHEN p.CNPJ IS NOT NULL AND p.CNPJ <> s.CNPJ THEN p.CNPJ END AS parent
    FROM stores s LEFT JOIN stores p ON p.CNPJ = s.CNPJ_REDE
), walk(start, node, steps, path) AS (
    SELECT v, v, 0, [v] FROM par
    UNION ALL
    SELECT w.start, p.parent, w.steps + 1, list_append(w.path, p.parent)
    FROM walk w JOIN par p ON p.v = w.node
    WHERE p.parent IS NOT NULL AND NOT list_contains(w.path, p.parent)
), last AS (
    SELECT start, arg_max(node, steps) AS node, max(steps) AS steps, arg_max(path, steps) AS path FROM walk GROUP BY start
), resolved AS (
    SELECT l.start, l.node, l.steps, l.path, p.parent,
           CASE WHEN p.parent IS NOT NULL THEN list_min(list_slice(l.path, list_position(l.path, p.parent), len(l.path))) END AS cyc_min
    FROM last l JOIN par p ON p.v = l.node
)
SELECT start AS CNPJ,
       CASE WHEN parent IS NULL THEN node ELSE cyc_min END AS RAIZ,
       CAST(CASE WHEN parent IS NULL THEN steps ELSE list_position(path, cyc_min) - 1 END AS BIGINT) AS NIVEL
FROM resolved
