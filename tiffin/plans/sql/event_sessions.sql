WITH e AS (
    SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), gaps AS (
    SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL 30 MINUTE, true) AS begins FROM e
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS FIRST, value, props)
), numbered AS (
    SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS FIRST, value, props
                                                   ROWS UNBOUNDED PRECEDING) AS visit FROM gaps
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       list(event_type ORDER BY ts, event_id, event_type NULLS FIRST) AS steps
FROM numbered GROUP BY user_id, visit
