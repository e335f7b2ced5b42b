SELECT cell_text, count(*) AS cell_count
FROM $coerce_numeric WHERE cell_number IS NULL
GROUP BY cell_text
QUALIFY count(*) * 100 >= sum(count(*)) OVER ()
