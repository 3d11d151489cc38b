-- Every raw post with the fields of a strict single JSON object body
-- (a repeated key keeps its last value), its validity and the user id's JSON type.
WITH raw AS (
  SELECT request_id, received_at,
         CASE WHEN coalesce(json_valid(body), false) AND regexp_matches(body, '^[ \t\r\n]*\{')
              THEN body END AS jb
  FROM page_view_requests
), obj AS (
  SELECT request_id, received_at, jb IS NOT NULL AS body_ok, json_keys(jb) AS ks,
         json_extract(jb, '$.*') AS vs
  FROM raw
), picked AS (
  SELECT request_id, received_at, body_ok,
         CASE WHEN list_contains(ks, 'page')
              THEN vs[len(ks) - list_position(list_reverse(ks), 'page') + 1] END AS pj,
         CASE WHEN list_contains(ks, 'user_id')
              THEN vs[len(ks) - list_position(list_reverse(ks), 'user_id') + 1] END AS uj,
         CASE WHEN list_contains(ks, 'session_id')
              THEN vs[len(ks) - list_position(list_reverse(ks), 'session_id') + 1] END AS sj
  FROM obj
), typed AS (
  SELECT request_id, received_at, body_ok, coalesce(json_type(uj) = 'VARCHAR', false) AS user_id_is_string,
         CASE WHEN json_type(pj) = 'VARCHAR' THEN json_extract_string(pj, '$')
              WHEN json_type(pj) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN json_extract_string(pj, '$')
              ELSE '' END AS page,
         CASE WHEN json_type(uj) IN ('UBIGINT', 'BIGINT', 'HUGEINT') THEN TRY_CAST(json_extract_string(uj, '$') AS BIGINT)
              WHEN json_type(uj) = 'DOUBLE'
                   AND CAST(json_extract_string(uj, '$') AS DOUBLE) = floor(CAST(json_extract_string(uj, '$') AS DOUBLE))
                   AND abs(CAST(json_extract_string(uj, '$') AS DOUBLE)) < 9.223372036854775e18
                THEN TRY_CAST(CAST(json_extract_string(uj, '$') AS DOUBLE) AS BIGINT)
              WHEN json_type(uj) = 'VARCHAR' AND regexp_full_match(json_extract_string(uj, '$'), '[+-]?[0-9]+')
                THEN TRY_CAST(json_extract_string(uj, '$') AS BIGINT)
         END AS user_id,
         CASE WHEN json_type(sj) = 'VARCHAR' THEN json_extract_string(sj, '$') END AS session_id
  FROM picked
)
SELECT * FROM typed
