-- Each fact of the transit report twice: under its county and under the Region.
SELECT *, county AS geography FROM report_facts
UNION ALL
SELECT *, 'Region' FROM report_facts
