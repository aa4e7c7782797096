-- Each distinct sign-up line, with its payload as "object" if that is a JSON object.
SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS object
FROM master_feed
