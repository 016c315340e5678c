-- Each jurisdiction with its plain name.
SELECT row_id, jurisdiction,
       if(jurisdiction LIKE '% County', left(jurisdiction, -7), regexp_replace(jurisdiction, ' \(part\)', '')) AS place
FROM housing_sheet
