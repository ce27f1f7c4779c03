WITH touches AS (
    SELECT booking_code, changed_at, booked_on FROM booking_changes
    UNION
    SELECT booking_code, changed_at, b.booked_on
    FROM booking_changes JOIN bookings b USING (booking_code)
)
SELECT changed_at::DATE AS changed_on,
       date_trunc('week', booked_on)::DATE + 7 * ahead::INTEGER AS report_week,
       count(DISTINCT booking_code) FILTER (ahead = 0) AS current_bookings,
       count(DISTINCT booking_code) FILTER (ahead > 0) AS history_bookings,
       bool_or(ahead = 0) AS refresh_fact
FROM (SELECT *, unnest(range(9)) AS ahead FROM touches WHERE booked_on IS NOT NULL)
GROUP BY changed_on, report_week
