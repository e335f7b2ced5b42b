WITH usable AS $usable
SELECT area_id, sheet_kind, code_good_service, u.date_month, count(*)::INT AS month_count,
       avg(w.cpi_index) AS mean_index, min(w.cpi_index) AS min_index, max(w.cpi_index) AS max_index,
       stddev_samp(w.pct_change) AS volatility
FROM usable u JOIN usable w USING (area_id, sheet_kind, code_good_service)
WHERE u.month_no - w.month_no BETWEEN 0 AND 11
GROUP BY ALL
