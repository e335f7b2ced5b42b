SELECT area_id, lineage_code, date_month, code_good_service, name_good_service, cpi_index, pct_change
FROM index_readings JOIN $series_lineage USING (area_id, code_good_service)
WHERE sheet_kind = 'divisions' AND code_count > 1
QUALIFY row_number() OVER (
    PARTITION BY area_id, lineage_code, date_month ORDER BY released_at DESC, reading_id DESC) = 1
