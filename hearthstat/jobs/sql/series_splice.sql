-- Both county series as one, repeats included.
SELECT * REPLACE (if(series = 'intercensal', year - 1959, cell_no)::INT AS cell_no) FROM spliced_series
