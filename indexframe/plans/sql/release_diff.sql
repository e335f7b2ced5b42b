WITH cells AS (
    SELECT *, dense_rank() OVER (PARTITION BY area_id ORDER BY released_at, workbook_id) AS release_no
    FROM index_readings
    QUALIFY row_number() OVER (
        PARTITION BY area_id, released_at, workbook_id, sheet_kind, code_good_service, date_month
        ORDER BY reading_id DESC) = 1
), releases AS (
    SELECT DISTINCT area_id, release_no, workbook_id, released_at FROM cells
), series AS (
    SELECT area_id, release_no, sheet_kind, code_good_service, true AS listed,
           last(name_good_service ORDER BY date_month) AS name
    FROM cells GROUP BY ALL
), series_changes AS (
    SELECT area_id, release_no,
           count(*) FILTER (o.listed IS NULL) AS series_added,
           count(*) FILTER (n.listed IS NULL) AS series_dropped,
           count(*) FILTER (n.listed AND o.listed AND n.name IS DISTINCT FROM o.name) AS series_renamed
    FROM series n
    FULL JOIN (SELECT * REPLACE (release_no + 1 AS release_no) FROM series) o
        USING (area_id, release_no, sheet_kind, code_good_service)
    GROUP BY ALL
), earlier AS (
    SELECT * REPLACE (release_no + 1 AS release_no) FROM cells
), new_months AS (
    SELECT area_id, release_no, count(DISTINCT date_month) AS added
    FROM cells ANTI JOIN earlier USING (area_id, release_no, date_month) GROUP BY ALL
), new_values AS (
    SELECT area_id, release_no, count(*) AS revised
    FROM cells JOIN earlier USING (area_id, release_no, sheet_kind, code_good_service, date_month)
    WHERE cells.cpi_index IS DISTINCT FROM earlier.cpi_index GROUP BY ALL
)
SELECT area_id, workbook_id, released_at,
       lag(workbook_id) OVER (PARTITION BY area_id ORDER BY release_no) AS previous_workbook_id,
       series_added, series_dropped, series_renamed,
       coalesce(added, 0) AS months_added, coalesce(revised, 0) AS values_revised
FROM releases JOIN series_changes USING (area_id, release_no)
LEFT JOIN new_months USING (area_id, release_no)
LEFT JOIN new_values USING (area_id, release_no)
QUALIFY previous_workbook_id IS NOT NULL
