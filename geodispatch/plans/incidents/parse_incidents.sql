-- Every message's six fields; one of the wrong JSON type is null.
WITH texts AS (SELECT msg_id, broker_ts, try(decode(payload)) AS text FROM incident_messages),
objects AS (SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS j FROM texts),
timed AS (SELECT *, j ->> '$.Start_Time' AS start_text FROM objects)
SELECT msg_id,
       utc(broker_ts) AS broker_ts,
       CASE WHEN json_type(j, '$.ID') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN j ->> '$.ID' END AS incident_id,
       CASE WHEN json_type(j, '$.Severity') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(j ->> '$.Severity' AS INT) END AS severity,
       clock_time(start_text) AS start_time,
       CASE WHEN json_type(j, '$.Start_Lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (j ->> '$.Start_Lat')::DOUBLE END AS lat,
       CASE WHEN json_type(j, '$.Start_Lng') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (j ->> '$.Start_Lng')::DOUBLE END AS lon,
       CASE WHEN json_type(j, '$.Description') = 'VARCHAR' THEN j ->> '$.Description' END AS description
FROM timed
