-- Late samples per subject and UTC hour of arrival, with the largest delay in seconds.
WITH s AS (SELECT DISTINCT ON (sample_id) * FROM samples),
w AS (SELECT *, to_timestamp(floor(epoch_us(recorded_at) / 10000000) * 10) AS window_start FROM s)
SELECT subject, to_timestamp(floor(epoch_us(loaded_at) / 3600000000) * 3600) AS arrival_hour, count(*) AS n_late,
       max((epoch_us(loaded_at) - epoch_us(recorded_at)) / 1e6) AS max_delay_s
FROM w WHERE loaded_at > window_start + INTERVAL 10 SECOND + INTERVAL 10 MINUTE
GROUP BY ALL
