-- Lines containing the recommendation-detail marker phrase.
SELECT value, log_day FROM rank_log WHERE contains(value, 'query index recommend topic time detail')
