-- uses: raw_cells
SELECT column_name, kind, cell, if(kind = 'number', try_cast(cell AS DOUBLE), NULL) AS number,
       count(*) AS n
FROM raw_cells
GROUP BY ALL
