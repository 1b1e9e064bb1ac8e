WITH nets AS (
    SELECT net, list_sort(list(src || '>' || dst)) AS arcs, list(dst || '>' || src) AS opposites
    FROM {{valid_arcs}} GROUP BY net
)
SELECT a.net AS net_a, b.net AS net_b,
       list_filter(a.arcs, lambda arc: list_contains(b.arcs, arc)) AS shared,
       list_filter(a.arcs, lambda arc: list_contains(b.opposites, arc)) AS reversed,
       list_filter(a.arcs, lambda arc: NOT list_contains(b.arcs || b.opposites, arc)) AS only_a,
       list_filter(b.arcs, lambda arc: NOT list_contains(a.arcs || a.opposites, arc)) AS only_b,
       (len(only_a) + len(only_b))::INT AS hamming
FROM nets a JOIN nets b ON a.net < b.net
