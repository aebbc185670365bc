SELECT reference_name, missing_key, count(*) AS row_count
FROM (
    SELECT 'edits' AS reference_name, c_customer_sk::VARCHAR AS missing_key FROM crm_edits
    WHERE c_customer_sk IS NOT NULL AND c_customer_sk NOT IN (SELECT c_customer_sk FROM crm_customer)
    UNION ALL
    SELECT 'app_verdicts', record_id FROM dq_results
    WHERE table_name = 'APP_CUSTOMERS' AND error_message IS NULL AND record_id NOT IN (SELECT id::VARCHAR
        FROM app_customers)
    UNION ALL
    SELECT 'crm_verdicts', record_id FROM dq_results
    WHERE table_name = 'CRM_CUSTOMER' AND error_message IS NULL AND record_id NOT IN (SELECT c_customer_sk::VARCHAR
        FROM crm_customer)
)
GROUP BY ALL
