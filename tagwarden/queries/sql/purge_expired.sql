SELECT * FROM process_logging WHERE creation_time IS NULL OR creation_time >= TIMESTAMP '2025-05-02'
