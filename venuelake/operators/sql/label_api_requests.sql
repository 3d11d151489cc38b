SELECT request_id, ts, service, method, endpoint FROM (__API_LABELS__)
