SELECT * FROM dq_results WHERE validation_timestamp IS NULL OR validation_timestamp >= TIMESTAMP '2025-05-02'
