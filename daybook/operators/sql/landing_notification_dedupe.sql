-- One row per event: its earliest notification and the number of copies.
WITH ev AS (
    SELECT *, CASE WHEN strftime(try_strptime(regexp_extract(object_key, '^(customers|orders|items)_([0-9]{8})\.csv$', 2), '%d%m%Y'), '%d%m%Y') = regexp_extract(object_key, '^(customers|orders|items)_([0-9]{8})\.csv$', 2) THEN CAST(try_strptime(regexp_extract(object_key, '^(customers|orders|items)_([0-9]{8})\.csv$', 2), '%d%m%Y') AS DATE) END AS batch_date, regexp_extract(object_key, '^(customers|orders|items)_([0-9]{8})\.csv$', 1) AS entity FROM landing_events
),
grouped AS (
    SELECT object_key, event_name, sequencer, arg_min_null(event_id, (event_time, event_id)) AS event_id,
           min(event_time) AS event_time, arg_min_null(size_bytes, (event_time, event_id)) AS size_bytes, CAST(count(*) AS BIGINT) AS copies
    FROM ev GROUP BY 1, 2, 3
)
SELECT * FROM grouped
