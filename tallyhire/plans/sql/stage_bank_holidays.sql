-- One row per division and holiday from the valid 'calendar/' payloads.
WITH valid AS (
    SELECT content::JSON AS j FROM api_payloads WHERE filename LIKE 'calendar/%' AND json_valid(content)
), divisions AS (
    SELECT j, unnest(json_keys(j)) AS division FROM valid
), events AS (
    SELECT division, unnest(CAST(json_extract(j, '$."' || division || '".events') AS JSON[])) AS e FROM divisions
)
SELECT DISTINCT division, CAST(e ->> 'date' AS DATE) AS holiday_date, e ->> 'title' AS holiday_name FROM events
