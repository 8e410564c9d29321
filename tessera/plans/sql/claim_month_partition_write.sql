-- The partitioned table after both writes holds every claim line.
SELECT * FROM claim_line
