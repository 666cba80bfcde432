-- Repeated (job_id, posted date, run_id) groups over the whole raw history.
WITH d AS (
  SELECT json_extract_string(payload, '$.slug') AS job_id, run_id, CASE WHEN regexp_full_match(json_extract_string(payload, '$.created_at'), '[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[+-]?[0-9]+[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') THEN TRY_CAST(regexp_replace(json_extract_string(payload, '$.created_at'), '^[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS s FROM raw_jobs
)
SELECT job_id, CASE WHEN s BETWEEN -62135596800 AND 253402300799 THEN DATE '1970-01-01' + CAST((s - (((s % 86400) + 86400) % 86400)) // 86400 AS INTEGER) END AS posted_time, run_id, count(*) AS n_rows
FROM d GROUP BY ALL HAVING count(*) > 1
