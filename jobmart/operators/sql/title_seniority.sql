-- Title seniority from seniority words in the lower-cased title.
WITH d AS (SELECT raw_id, json_extract_string(payload, '$.title') AS job_title FROM raw_jobs)
SELECT raw_id, job_title,
       CASE WHEN job_title IS NULL THEN NULL
            WHEN contains(lower(job_title), 'senior') OR contains(lower(job_title), 'sr.')
              OR contains(lower(job_title), 'lead') THEN 'senior'
            WHEN contains(lower(job_title), 'junior') OR contains(lower(job_title), 'jr.') THEN 'junior'
            ELSE 'mid' END AS seniority_level
FROM d
