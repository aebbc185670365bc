-- uses: validate_schema
SELECT calls.run AS validation_id, target,
    count(record_id) - count(error_message) AS records_processed, count(error_message) AS rules_with_errors,
    CASE WHEN count(record_id) = 0 THEN format('No data quality rules found for: {}', target)
        ELSE format('Validation completed. ID: {}, Records processed: {}, Rules with errors: {}', calls.run,
            records_processed, rules_with_errors)
    END AS status_text
FROM (VALUES ('DQ_1', 'CRM.APP_CUSTOMERS'), ('DQ_2', 'crm.crm_customer'), ('DQ_3', 'CRM'),
    ('DQ_4', 'CRM.NO_SUCH_TABLE')) AS calls(run, target)
LEFT JOIN validate_schema ON upper(target) IN ('CRM', 'CRM.' || table_name)
GROUP BY calls.run, target
