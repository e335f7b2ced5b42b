WITH latest AS (
    SELECT * FROM $current WHERE sheet_kind = 'groups'
    QUALIFY date_month = max(date_month) OVER (PARTITION BY area_id)
)
SELECT area_id,
       row_number() OVER (
           PARTITION BY area_id ORDER BY cpi_index DESC NULLS LAST, code_good_service
       )::INT AS group_rank,
       code_good_service, date_month, cpi_index
FROM latest WHERE code_good_service NOT IN ('0999', '02', '12', '13', '12+13')
