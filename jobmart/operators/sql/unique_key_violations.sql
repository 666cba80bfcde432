-- Repeated values of the declared unique keys.
SELECT 'raw_jobs' AS table_name, 'raw_id' AS key_name, CAST(raw_id AS VARCHAR) AS key_value, count(*) AS n_rows
  FROM raw_jobs WHERE raw_id IS NOT NULL GROUP BY raw_id HAVING count(*) > 1
UNION ALL SELECT 'raw_jobs', 'job_id,run_id', job_id || '|' || run_id, count(*)
  FROM raw_jobs WHERE job_id IS NOT NULL AND run_id IS NOT NULL GROUP BY job_id, run_id HAVING count(*) > 1
UNION ALL SELECT 'dim_company', 'company_key', CAST(company_key AS VARCHAR), count(*)
  FROM dim_company WHERE company_key IS NOT NULL GROUP BY company_key HAVING count(*) > 1
UNION ALL SELECT 'dim_company', 'company_name', company_name, count(*)
  FROM dim_company WHERE company_name IS NOT NULL GROUP BY company_name HAVING count(*) > 1
UNION ALL SELECT 'dim_location', 'location_key', CAST(location_key AS VARCHAR), count(*)
  FROM dim_location WHERE location_key IS NOT NULL GROUP BY location_key HAVING count(*) > 1
UNION ALL SELECT 'dim_location', 'location', location, count(*)
  FROM dim_location WHERE location IS NOT NULL GROUP BY location HAVING count(*) > 1
UNION ALL SELECT 'dim_job_title', 'job_title_key', CAST(job_title_key AS VARCHAR), count(*)
  FROM dim_job_title WHERE job_title_key IS NOT NULL GROUP BY job_title_key HAVING count(*) > 1
UNION ALL SELECT 'dim_job_title', 'job_title', job_title, count(*)
  FROM dim_job_title WHERE job_title IS NOT NULL GROUP BY job_title HAVING count(*) > 1
