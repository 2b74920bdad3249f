-- Days left (whole 24-hour periods, at least 0) and urgency of active fundings at 2025-07-01 12:00.
SELECT funding_id, end_date,
       coalesce(greatest(floor(epoch_us(end_date - TIMESTAMP '2025-07-01 12:00:00') / 86400000000.0), 0), 0)::BIGINT AS days_left,
       1.0 / (1.0 + coalesce(greatest(floor(epoch_us(end_date - TIMESTAMP '2025-07-01 12:00:00') / 86400000000.0), 0), 0)) AS urgency
FROM fundings
WHERE status = '진행중'
