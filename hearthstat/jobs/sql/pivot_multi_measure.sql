-- Unrounded county totals with a column per measure and zone.
SELECT year, county,
       if(bool_or(pop IS NULL), NULL, sum(pop)) AS pop,
       if(bool_or(is_in AND pop IS NULL), NULL, sum(pop) FILTER (is_in)) AS pop_in_hct,
       if(bool_or(is_out AND pop IS NULL), NULL, sum(pop) FILTER (is_out)) AS pop_out_hct,
       if(bool_or(hu IS NULL), NULL, sum(hu)) AS hu,
       if(bool_or(is_in AND hu IS NULL), NULL, sum(hu) FILTER (is_in)) AS hu_in_hct,
       if(bool_or(is_out AND hu IS NULL), NULL, sum(hu) FILTER (is_out)) AS hu_out_hct,
       if(bool_or(hh IS NULL), NULL, sum(hh)) AS hh,
       if(bool_or(is_in AND hh IS NULL), NULL, sum(hh) FILTER (is_in)) AS hh_in_hct,
       if(bool_or(is_out AND hh IS NULL), NULL, sum(hh) FILTER (is_out)) AS hh_out_hct
FROM report_facts
GROUP BY year, county
