-- A backfill ends with the status table of the same months.
SELECT * FROM {screening_status}
