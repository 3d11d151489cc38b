SELECT view_id, visitor, session_no, session_id AS session_id_sent FROM (__SESSIONIZED__)
