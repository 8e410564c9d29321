-- Claim lines filed in the three months ending 202412.
SELECT * FROM claim_line WHERE file_month IN (202410, 202411, 202412)
