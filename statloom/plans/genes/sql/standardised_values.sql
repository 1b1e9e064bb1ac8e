SELECT *, if(min(value) OVER gene < max(value) OVER gene,
             (value - avg(value) OVER gene) / stddev(value) OVER gene, 0) AS z
FROM {{gene_values}}
WINDOW gene AS (PARTITION BY feature)
