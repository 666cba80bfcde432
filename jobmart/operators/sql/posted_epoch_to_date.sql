-- Creation time in epoch seconds to a UTC date and yyyyMMdd key; NULL when unreadable.
WITH d AS (
  SELECT raw_id, json_extract_string(payload, '$.created_at') AS posted_time FROM raw_jobs
), n AS (
  SELECT raw_id, posted_time,
         CASE WHEN regexp_full_match(posted_time,
           '[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[+-]?[0-9]+[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')
              THEN TRY_CAST(regexp_replace(posted_time,
           '^[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT)
         END AS secs
  FROM d
), v AS (
  SELECT raw_id, posted_time,
         CASE WHEN secs BETWEEN -62135596800 AND 253402300799
              THEN DATE '1970-01-01' + CAST((secs - (((secs % 86400) + 86400) % 86400)) // 86400 AS INTEGER)
         END AS posted_date
  FROM n
)
SELECT raw_id, posted_time, posted_date,
       CAST(year(posted_date) * 10000 + month(posted_date) * 100 + day(posted_date) AS INTEGER) AS posted_date_key
FROM v
