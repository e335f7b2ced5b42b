-- Current readings with a positive index, with consecutive month numbers.
SELECT *, year(date_month) * 12 + month(date_month) AS month_no FROM $current WHERE cpi_index > 0
