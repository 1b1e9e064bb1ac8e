-- Every level of every node under every configuration of its parents, built up one parent at a time.
WITH RECURSIVE arcs AS {{valid_arcs}}, declared AS {{declared_levels}}, configurations AS (
    SELECT net, node, r, level, []::VARCHAR[] AS settings,
           (SELECT coalesce(list(src ORDER BY src), []) FROM arcs WHERE arcs.net = nets.net AND dst = node) AS pending
    FROM (SELECT DISTINCT net FROM arcs) nets, declared
    UNION ALL
    SELECT net, c.node, c.r, c.level, list_append(settings, parent.node || '=' || parent.level), pending[2:]
    FROM configurations c JOIN declared parent ON parent.node = pending[1]
)
SELECT net, node, coalesce(array_to_string(settings, ','), '') AS parent_levels, level, r,
       count(*) OVER (PARTITION BY net, node) / r AS q
FROM configurations
WHERE len(pending) = 0
