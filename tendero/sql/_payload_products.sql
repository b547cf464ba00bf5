SELECT p.payload_id, p.received_at, CAST(t.i AS INTEGER) AS position,
       json_extract(p.body, '$[' || CAST(t.i AS VARCHAR) || ']') AS el
FROM payloads_utc p,
     LATERAL (SELECT unnest(range(CAST(json_array_length(p.body) AS BIGINT))) AS i) t
WHERE p.http_status = 200 AND json_valid(p.body) AND json_type(p.body) = 'ARRAY'
