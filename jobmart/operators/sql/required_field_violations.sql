-- Raw rows staging would reject for a missing field, over the whole raw history.
WITH d AS (
  SELECT raw_id, run_id, json_extract_string(payload, '$.slug') AS job_id, json_extract_string(payload, '$.company_name') AS company_name, json_extract_string(payload, '$.title') AS role,
         json_extract_string(payload, '$.location') AS location, json_extract_string(payload, '$.description') AS description, CASE WHEN regexp_full_match(json_extract_string(payload, '$.created_at'), '[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[+-]?[0-9]+[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') THEN TRY_CAST(regexp_replace(json_extract_string(payload, '$.created_at'), '^[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS s
  FROM raw_jobs
), m AS (
  SELECT raw_id, job_id, run_id,
         list_filter([CASE WHEN job_id IS NULL THEN 'job_id' END, CASE WHEN company_name IS NULL THEN 'company_name' END,
                      CASE WHEN role IS NULL THEN 'role' END, CASE WHEN location IS NULL THEN 'location' END,
                      CASE WHEN description IS NULL THEN 'description' END,
                      CASE WHEN (CASE WHEN s BETWEEN -62135596800 AND 253402300799 THEN DATE '1970-01-01' + CAST((s - (((s % 86400) + 86400) % 86400)) // 86400 AS INTEGER) END) IS NULL THEN 'posted_time' END], lambda x: x IS NOT NULL) AS missing
  FROM d
)
SELECT raw_id, job_id, run_id, missing FROM m WHERE len(missing) > 0
