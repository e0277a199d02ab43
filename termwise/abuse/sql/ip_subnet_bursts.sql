-- Runs of signups from one IPv4 network, at most 24 hours apart, by three customers or more.
WITH by_subnet AS (
    SELECT DISTINCT *, array_to_string(string_split(ip_address, '.')[:3], '.') || '.0/24' AS subnet
    FROM raw_trial_signups
    WHERE len(string_split(ip_address, '.')) = 4 AND list_has_all(range(256)::VARCHAR[], string_split(ip_address, '.'))
), paused AS (
    SELECT *, epoch_us(started_at) - epoch_us(lag(started_at) OVER (PARTITION BY subnet ORDER BY started_at)) AS pause
    FROM by_subnet
), bursts AS (
    SELECT *, count(*) FILTER (WHERE pause > 24 * 3600e6) OVER (PARTITION BY subnet ORDER BY started_at) AS burst
    FROM paused
)
SELECT subnet, min(started_at) AS burst_start, max(started_at) AS burst_end, count(*) AS signups,
       count(DISTINCT customer_id) AS customers, count(DISTINCT ip_address) AS addresses
FROM bursts
GROUP BY subnet, burst
HAVING customers >= 3
