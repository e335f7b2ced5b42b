-- Every reading once.
SELECT DISTINCT * FROM index_readings
