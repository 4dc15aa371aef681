-- Each ambulance's last clean fix.
SELECT * FROM silver_gps QUALIFY ts = max(ts) OVER (PARTITION BY ambulance_id)
