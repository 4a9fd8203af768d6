-- Magic byte, unsigned big-endian schema id and body of messages of at least 5 bytes.
SELECT topic, kafka_partition, kafka_offset,
       CAST(('0x' || substr(hex(msg_value), 1, 2)) AS INTEGER) AS magic,
       CAST(('0x' || substr(hex(msg_value), 3, 8)) AS BIGINT) AS schema_id,
       unhex(substr(hex(msg_value), 11)) AS body
FROM transaction_frames
WHERE msg_value IS NOT NULL AND octet_length(msg_value) >= 5
