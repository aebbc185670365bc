SELECT DISTINCT * FROM signups
