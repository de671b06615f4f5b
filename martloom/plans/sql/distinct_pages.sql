-- Each stored API page once, with its parsed body.
SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS parsed FROM (SELECT DISTINCT * FROM api_pages)
