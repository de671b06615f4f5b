-- uses: visit_views
-- The span and size of each visit.
SELECT visitor_id, min(viewed_at) AS session_start, max(viewed_at) AS session_end, count(*) AS page_views
FROM visit_views
GROUP BY visitor_id, visit
