SELECT code_good_service, date_month, area_id, year_ratio,
       rank() OVER (w ORDER BY year_ratio DESC) AS area_rank, count(*) OVER w AS area_count,
       median(year_ratio) OVER w AS median_ratio
FROM $year_ratios WHERE sheet_kind = 'groups' AND code_good_service IN ('0999', '01')
WINDOW w AS (PARTITION BY code_good_service, date_month)
