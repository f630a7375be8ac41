-- Each event that is not deleted, once.
SELECT DISTINCT * FROM tracking_events WHERE data_status IS DISTINCT FROM 2
