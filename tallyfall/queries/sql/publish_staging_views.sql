-- uses: staged_cells
SELECT model_name, column_name, column_position, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count
FROM staged_cells
GROUP BY ALL
