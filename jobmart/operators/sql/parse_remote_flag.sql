-- The remote value as a boolean from JSON booleans or loose text; unreadable text is an error.
WITH d AS (
  SELECT raw_id, json_extract_string(payload, '$.remote') AS remote_text FROM raw_jobs
), v AS (
  SELECT raw_id, remote_text,
         lower(regexp_replace(remote_text,
           '^[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
           '', 'g')) AS t
  FROM d
), f AS (
  SELECT raw_id, remote_text,
         CASE WHEN t IN ('t', 'tr', 'tru', 'true', 'y', 'ye', 'yes', 'on', '1') THEN TRUE
              WHEN t IN ('f', 'fa', 'fal', 'fals', 'false', 'n', 'no', 'of', 'off', '0') THEN FALSE
         END AS is_remote
  FROM v
)
SELECT raw_id, remote_text, is_remote, (remote_text IS NOT NULL AND is_remote IS NULL) AS is_error
FROM f
