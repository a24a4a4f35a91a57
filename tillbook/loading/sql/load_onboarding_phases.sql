-- One row per application line and phase that it has reached.
-- uses: load_onboarding_applications
SELECT path, line_no, activity, application_id, business_name, channel, score, average_delivery_days, activity_time
FROM load_onboarding_applications
UNPIVOT (activity_time FOR activity IN (
    quotation, initiated, awaiting_documents, awaiting_signature,
    underwriting, additional_information, underwriting_documents, closed
))
