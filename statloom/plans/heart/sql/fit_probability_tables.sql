SELECT net, node, parent_levels, level, n,
       (n + 1 / (r * q)) / (sum(n) OVER (PARTITION BY net, node, parent_levels) + 1 / q) AS p
FROM (
    SELECT net, node, parent_levels, level, r, q, coalesce(sum(n), 0)::BIGINT AS n
    FROM {{table_cells}} LEFT JOIN {{family_counts}} USING (net, node, parent_levels, level)
    GROUP BY ALL
)
