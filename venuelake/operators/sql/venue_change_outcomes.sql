SELECT request_id, action, venue_id, caller_id, outcome FROM (__CREATE_OUTCOMES__)
UNION ALL
SELECT request_id, action, venue_id, caller_id, outcome FROM (__UPDATE_OUTCOMES__)
