WITH published AS (
    SELECT * FROM index_readings
    QUALIFY row_number() OVER (
        PARTITION BY area_id, sheet_kind, code_good_service, date_month, released_at
        ORDER BY reading_id DESC) = 1
), starts AS (
    SELECT * FROM published
    WINDOW w AS (PARTITION BY area_id, sheet_kind, code_good_service, date_month ORDER BY released_at)
    QUALIFY row_number() OVER w = 1 OR cpi_index IS DISTINCT FROM lag(cpi_index) OVER w
)
SELECT area_id, sheet_kind, code_good_service, date_month, (row_number() OVER v)::INT AS version_no,
       cpi_index, released_at AS valid_from, lead(released_at) OVER v AS valid_to
FROM starts
WINDOW v AS (PARTITION BY area_id, sheet_kind, code_good_service, date_month ORDER BY released_at)
