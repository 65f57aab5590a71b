SELECT DISTINCT * FROM alert_log
