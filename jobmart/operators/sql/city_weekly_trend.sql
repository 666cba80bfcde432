-- Distinct postings per city text and week, with the previous week's count.
WITH first_rows AS (
  SELECT raw_id, job_id, run_id, run_date, payload FROM (
    SELECT raw_id, job_id, run_id, run_date, payload,
           row_number() OVER (PARTITION BY job_id, run_id ORDER BY raw_id) AS rn
    FROM raw_jobs WHERE job_id IS NOT NULL) WHERE rn = 1
), fields AS (
  SELECT raw_id, job_id, run_id, run_date, payload,
         json_extract_string(payload, '$.company_name') AS company_raw, json_extract_string(payload, '$.title') AS title, json_extract_string(payload, '$.location') AS location,
         lower(regexp_replace(json_extract_string(payload, '$.description'), '<[^>]+>', '', 'g')) AS descr,
         lower(regexp_replace(json_extract_string(payload, '$.remote'), '^[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS remote_t,
         CASE WHEN regexp_full_match(json_extract_string(payload, '$.created_at'), '[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[+-]?[0-9]+[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') THEN TRY_CAST(regexp_replace(json_extract_string(payload, '$.created_at'), '^[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS created_epoch
  FROM first_rows
), listings AS (
  SELECT raw_id, job_id, run_id, run_date,
         strptime(run_id, '%Y_%m_%d_%H%M%S') AS run_time,
         regexp_replace(company_raw, '^[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS company, title, location,
         CASE WHEN location IS NULL OR location = '' THEN '' ELSE regexp_replace(string_split(regexp_replace(lower(location), '^[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',')[1], '^[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS city, CASE WHEN location IS NULL OR location = '' THEN '' ELSE regexp_replace(string_split(regexp_replace(lower(location), '^[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',')[2], '^[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS state, CASE WHEN location IS NULL OR location = '' THEN '' ELSE regexp_replace(string_split(regexp_replace(lower(location), '^[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ',')[3], '^[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS country,
         CASE WHEN title IS NULL THEN NULL
              WHEN contains(lower(title), 'senior') OR contains(lower(title), 'sr.') OR contains(lower(title), 'lead') THEN 'senior'
              WHEN contains(lower(title), 'junior') OR contains(lower(title), 'jr.') THEN 'junior'
              ELSE 'mid' END AS seniority_level,
         CASE WHEN descr IS NULL THEN NULL
              WHEN contains(descr, 'senior') OR contains(descr, 'lead') THEN 'senior'
              WHEN contains(descr, 'junior') OR contains(descr, 'graduate') OR contains(descr, 'entry') THEN 'fresher'
              ELSE 'mid' END AS experience_level,
         CASE WHEN remote_t IN ('t', 'tr', 'tru', 'true', 'y', 'ye', 'yes', 'on', '1') THEN TRUE
              WHEN remote_t IN ('f', 'fa', 'fal', 'fals', 'false', 'n', 'no', 'of', 'off', '0') THEN FALSE END AS is_remote,
         CASE WHEN created_epoch BETWEEN -62135596800 AND 253402300799 THEN DATE '1970-01-01' + CAST((created_epoch - (((created_epoch % 86400) + 86400) % 86400)) // 86400 AS INTEGER) END AS posted_date,
         payload, created_epoch
  FROM fields
), weekly AS (
  SELECT city, CAST(date_trunc('week', run_date) AS DATE) AS week, count(DISTINCT job_id) AS n_postings
  FROM listings GROUP BY ALL
)
SELECT w.city, w.week, w.n_postings, coalesce(p.n_postings, 0) AS prev_week_postings,
       w.n_postings - coalesce(p.n_postings, 0) AS change
FROM weekly w LEFT JOIN weekly p ON p.city IS NOT DISTINCT FROM w.city AND p.week + 7 = w.week
