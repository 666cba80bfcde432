-- Company names without outer whitespace; case and inner text kept.
SELECT raw_id,
       json_extract_string(payload, '$.company_name') AS company_name_raw,
       regexp_replace(json_extract_string(payload, '$.company_name'),
         '^[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
         '', 'g') AS company_name
FROM raw_jobs
