-- The maintained status equals the batch status.
SELECT * FROM {screening_status}
