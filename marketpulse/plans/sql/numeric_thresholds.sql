-- Lenient digit check of each given threshold.
SELECT request_id, threshold, regexp_full_match(replace(threshold, '.', ''), '[0-9]+') AS is_digits
FROM run_requests WHERE threshold IS NOT NULL
