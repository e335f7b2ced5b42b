-- The last reading of every series and month within each workbook.
SELECT * FROM index_readings
QUALIFY row_number() OVER (
    PARTITION BY workbook_id, sheet_kind, code_good_service, date_month
    ORDER BY reading_id DESC) = 1
