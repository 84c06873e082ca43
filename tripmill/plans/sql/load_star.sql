SELECT * FROM {{star_totals:trips}}
