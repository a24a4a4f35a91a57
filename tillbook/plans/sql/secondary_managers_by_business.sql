-- The timeline of each business's secondary managers.
-- uses: manager_timelines
SELECT * EXCLUDE (kind) FROM manager_timelines WHERE kind = 'secondary'
