-- Experience level from the lower-cased, tag-free description.
WITH d AS (
  SELECT raw_id,
         lower(regexp_replace(json_extract_string(payload, '$.description'), '<[^>]+>', '', 'g')) AS t
  FROM raw_jobs
)
SELECT raw_id,
       CASE WHEN t IS NULL THEN NULL
            WHEN contains(t, 'senior') OR contains(t, 'lead') THEN 'senior'
            WHEN contains(t, 'junior') OR contains(t, 'graduate') OR contains(t, 'entry') THEN 'fresher'
            ELSE 'mid' END AS experience_level
FROM d
