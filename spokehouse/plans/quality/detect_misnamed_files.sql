-- uses: layout_fits
SELECT filename, total_rows, named_layout, named_rows,
       IF(fitting > 0, layout, 'unknown') AS best_layout,
       fitting AS best_rows,
       best_layout <> named_layout AS misnamed,
       lost_trips
FROM (
    SELECT filename, named_layout, layout,
           count(*) AS total_rows,
           count(*) FILTER (named_layout IN layouts) AS named_rows,
           count(*) FILTER (layout IN layouts) AS fitting,
           count(*) FILTER (layout IN layouts AND named_layout NOT IN layouts) AS lost_trips
    FROM (SELECT *, unnest(['plain', 'shifted', 'slash']) AS layout FROM layout_fits)
    GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY filename ORDER BY fitting DESC, layout <> named_layout, layout) = 1
