-- Rows, runs, postings, payload bytes and share of all rows per run date.
SELECT run_date, count(*) AS n_rows, count(DISTINCT run_id) AS n_runs, count(DISTINCT job_id) AS n_postings,
       CAST(sum(octet_length(encode(payload))) AS BIGINT) AS payload_bytes,
       count(*) / sum(count(*)) OVER () AS share
FROM raw_jobs GROUP BY run_date
