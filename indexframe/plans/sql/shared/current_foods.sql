-- Current readings of the food total and the food classes.
SELECT * FROM $current
WHERE (sheet_kind = 'groups' AND code_good_service = '01')
   OR (sheet_kind = 'divisions' AND code_good_service LIKE '01__')
