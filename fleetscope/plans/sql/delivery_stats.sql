-- Replies per host and connection: successes, errors, missing, failed health checks.
SELECT host, conn_id,
       count(*) FILTER (WHERE reply IS NOT NULL AND NOT starts_with(ltrim(reply), '-1')) AS successes,
       count(*) FILTER (WHERE reply IS NOT NULL AND starts_with(ltrim(reply), '-1')) AS errors,
       count(*) FILTER (WHERE reply IS NULL) AS no_reply,
       count(*) FILTER (WHERE command = 'HEALTHCHECK' AND (reply IS NULL OR starts_with(ltrim(reply), '-1'))) AS failed_health_checks
FROM collector_replies
GROUP BY host, conn_id
