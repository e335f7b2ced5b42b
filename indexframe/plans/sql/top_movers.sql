SELECT area_id, date_month, IF(pct_change > 0, 'up', 'down') AS direction,
       row_number() OVER (
           PARTITION BY area_id, date_month, sign(pct_change)
           ORDER BY abs(pct_change) DESC, code_good_service
       )::INT AS mover_rank,
       code_good_service, name_good_service, cpi_index, pct_change
FROM $current WHERE sheet_kind = 'divisions' AND code_good_service <> '0999' AND pct_change <> 0
QUALIFY mover_rank <= 3
