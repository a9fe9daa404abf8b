SELECT branch_id, sold_at::DATE AS sale_date, count(*) AS tickets,
    count(*) FILTER (outcome = 'violation') AS violations, violations = 0 AS committed,
    if(violations = 0, count(*), 0) AS headers_written,
    if(violations = 0, coalesce(sum(line_count), 0), 0)::BIGINT AS lines_written
FROM {{ticket_outcomes}}
WHERE outcome IN ('loaded', 'violation')
GROUP BY branch_id, sale_date
