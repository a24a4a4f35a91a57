-- The timeline of each business's primary managers.
-- uses: manager_timelines
SELECT * EXCLUDE (kind) FROM manager_timelines WHERE kind = 'manager'
