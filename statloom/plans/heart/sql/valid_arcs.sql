WITH RECURSIVE paths AS (
    SELECT net, src, dst FROM net_arcs
    UNION
    SELECT paths.net, paths.src, step.dst FROM paths JOIN net_arcs step ON step.net = paths.net AND step.src = paths.dst
), nodes AS (SELECT node FROM {{declared_levels}})
SELECT DISTINCT net, src, dst FROM net_arcs
WHERE net NOT IN (SELECT net FROM paths WHERE src = dst OR src NOT IN (FROM nodes) OR dst NOT IN (FROM nodes))
