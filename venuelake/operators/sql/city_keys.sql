-- Every venue with its city key: NFC, white space collapsed and trimmed, lower-cased; empty is null.
SELECT v.*, nullif(lower(trim(regexp_replace(nfc_normalize(v.city), '[[:space:]\pZ\x85]+', ' ', 'g'))), '') AS city_key
FROM venues v
