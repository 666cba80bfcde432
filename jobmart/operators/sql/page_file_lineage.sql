-- Run id, page and run date of every landed file named jobs_...; bad names flagged.
WITH p AS (
  SELECT file_name,
         CASE WHEN strpos(file_name, '_page_') > 0 THEN substr(file_name, 6, strpos(file_name, '_page_') - 6) END AS rid,
         CASE WHEN strpos(file_name, '_page_') > 0 THEN split_part(substr(file_name, strpos(file_name, '_page_') + 6), '.', 1) END AS pg
  FROM job_pages WHERE starts_with(file_name, 'jobs_')
), v AS (
  SELECT file_name, rid, CASE WHEN regexp_full_match(pg, '[0-9]+') THEN TRY_CAST(pg AS INTEGER) END AS page,
         TRY_CAST(try_strptime(substr(rid, 1, 10), '%Y_%m_%d') AS DATE) AS d
  FROM p
)
SELECT file_name,
       CASE WHEN rid IS NOT NULL AND page IS NOT NULL AND d IS NOT NULL THEN rid END AS run_id,
       CASE WHEN rid IS NOT NULL AND page IS NOT NULL AND d IS NOT NULL THEN page END AS page,
       CASE WHEN rid IS NOT NULL AND page IS NOT NULL AND d IS NOT NULL THEN d END AS run_date,
       NOT (rid IS NOT NULL AND page IS NOT NULL AND d IS NOT NULL) AS bad_name
FROM v
