-- Every text in the housing cells with both readings as a count.
SELECT cell_text, count(*) AS cell_count, coalesce(whole, 0) AS estimate, coalesce(number, 0) AS with_decimals
FROM housing_cells
GROUP BY ALL
