-- Each usable index divided by that of twelve months earlier.
WITH usable AS $usable
SELECT area_id, sheet_kind, code_good_service, u.date_month, u.cpi_index / e.cpi_index AS year_ratio
FROM usable u JOIN (SELECT * REPLACE (month_no + 12 AS month_no) FROM usable) e
    USING (area_id, sheet_kind, code_good_service, month_no)
