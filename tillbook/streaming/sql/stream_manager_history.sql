-- The stream ends with the same spans as the batch job.
-- uses: manager_history
SELECT * FROM manager_history
