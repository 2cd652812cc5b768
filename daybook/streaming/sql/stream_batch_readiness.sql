-- Per batch day: entities whose files were created, completeness and completion time.
WITH ev AS (
    SELECT *, CASE WHEN strftime(try_strptime(regexp_extract(object_key, '^(customers|orders|items)_([0-9]{8})\.csv$', 2), '%d%m%Y'), '%d%m%Y') = regexp_extract(object_key, '^(customers|orders|items)_([0-9]{8})\.csv$', 2) THEN CAST(try_strptime(regexp_extract(object_key, '^(customers|orders|items)_([0-9]{8})\.csv$', 2), '%d%m%Y') AS DATE) END AS batch_date, regexp_extract(object_key, '^(customers|orders|items)_([0-9]{8})\.csv$', 1) AS entity FROM landing_events
),
firsts AS (
    SELECT batch_date, entity, min(event_time) AS t FROM ev
    WHERE batch_date IS NOT NULL AND starts_with(event_name, 'ObjectCreated') GROUP BY 1, 2
)
SELECT batch_date, list_sort(list(entity)) AS present, count(*) = 3 AS complete,
       CASE WHEN count(*) = 3 THEN max(t) END AS completed_at
FROM firsts GROUP BY 1
