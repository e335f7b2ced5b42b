SELECT area_id, r.name_good_service AS name_food, short_name_food, r.code_good_service AS code_food,
       date_month, cpi_index, pct_change
FROM $current_foods r
LEFT JOIN food_labels l ON l.code_food = r.code_good_service AND l.name_food = r.name_good_service
