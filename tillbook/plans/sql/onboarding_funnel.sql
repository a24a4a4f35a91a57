-- Applications and their waiting times by starting month, channel and phase.
-- uses: load_onboarding_phases
WITH latest AS (
    SELECT path, line_no
    FROM load_onboarding_applications JOIN (SELECT DISTINCT path, received_at FROM landed_files) USING (path)
    WHERE application_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY received_at DESC, path DESC, line_no DESC) = 1
),
stays AS (
    SELECT
        application_id, channel, activity,
        date_trunc('month', min(activity_time) OVER (PARTITION BY application_id))::DATE AS cohort_month,
        date_diff('second', activity_time, lead(activity_time) OVER (
            PARTITION BY application_id
            ORDER BY activity_time, list_position([
                'quotation', 'initiated', 'awaiting_documents', 'awaiting_signature',
                'underwriting', 'additional_information', 'underwriting_documents', 'closed'
            ], activity)
        )) AS seconds
    FROM load_onboarding_phases JOIN latest USING (path, line_no)
),
ranked AS (
    SELECT
        *, count(DISTINCT application_id) OVER (PARTITION BY cohort_month, channel) AS cohort_size,
        count(seconds) OVER (PARTITION BY cohort_month, channel, activity ORDER BY seconds) AS no_longer,
        count(seconds) OVER (PARTITION BY cohort_month, channel, activity) AS moved_on_count
    FROM stays
)
SELECT
    cohort_month, channel, activity, cohort_size, count(*) AS reached_count, moved_on_count,
    min(seconds) FILTER (100 * no_longer >= 50 * moved_on_count) AS median_seconds,
    min(seconds) FILTER (100 * no_longer >= 90 * moved_on_count) AS p90_seconds
FROM ranked
GROUP BY cohort_month, channel, activity, cohort_size, moved_on_count
