WITH usable AS $usable
SELECT area_id, sheet_kind, code_good_service,
       first(u.date_month ORDER BY u.cpi_index DESC, u.date_month) AS peak_month,
       max(u.cpi_index) AS peak_index, max(u.date_month) AS latest_month,
       arg_max(u.cpi_index, u.date_month) AS latest_index,
       latest_index / peak_index AS share_of_peak, min(u.cpi_index / e.cpi_index) AS worst_share
FROM usable u JOIN usable e USING (area_id, sheet_kind, code_good_service)
WHERE e.date_month <= u.date_month
GROUP BY area_id, sheet_kind, code_good_service
