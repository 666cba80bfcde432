-- Each raw row's description with every '<...>' span deleted.
SELECT raw_id,
       json_extract_string(payload, '$.description') AS description,
       regexp_replace(json_extract_string(payload, '$.description'), '<[^>]+>', '', 'g') AS job_description
FROM raw_jobs
