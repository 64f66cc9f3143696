-- Every ranking-log line of the log's full day range.
SELECT value, log_day FROM rank_log
