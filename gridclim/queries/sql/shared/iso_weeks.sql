-- Daily rows as ISO weeks; the label is the Monday.
WITH by_monday AS (SELECT *, date_trunc('week', date)::DATE AS label FROM $rows)
SELECT isoyear(label)::INTEGER AS year, week(label)::INTEGER AS week, * FROM ${aggregated:by_monday}
