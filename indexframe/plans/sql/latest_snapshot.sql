SELECT area_id, code_good_service, name_good_service, date_month,
       strftime(date_month, '%B %Y') AS date_label, cpi_index, pct_change
FROM $current WHERE sheet_kind = 'groups'
QUALIFY date_month = max(date_month) OVER () AND code_good_service NOT IN ('02', '12', '13')
