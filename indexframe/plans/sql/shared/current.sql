-- The newest reading of every series and month.
SELECT * FROM index_readings
QUALIFY row_number() OVER (
    PARTITION BY area_id, sheet_kind, code_good_service, date_month
    ORDER BY released_at DESC, reading_id DESC) = 1
