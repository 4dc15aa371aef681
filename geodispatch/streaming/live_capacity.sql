-- Each facility's last change in the log, unless that is a delete.
SELECT facility_id, after_row.icu_beds, after_row.staffed_beds, lsn, utc(changed_at) AS changed_at
FROM icu_changes
QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY lsn DESC) = 1 AND op <> 'd'
