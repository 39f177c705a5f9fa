WITH trimmed AS ${whole_weeks:$rows}
SELECT * FROM ${iso_weeks:trimmed}
