"""Multi-step jobs that read rules, run operators, persist the results and write audit logs."""
