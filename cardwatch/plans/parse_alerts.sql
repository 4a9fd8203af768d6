-- Typed fields of every alert message and the first failed check.
WITH m AS (
    SELECT kafka_partition, kafka_offset, received_at, payload,
           coalesce(json_valid(payload), false) AS ok_json
    FROM alert_messages
),
o AS (
    SELECT *, ok_json AND json_type(CASE WHEN ok_json THEN payload END) = 'OBJECT' AS is_obj FROM m
),
t AS (
    SELECT *,
           CASE WHEN is_obj THEN payload END AS p
    FROM o
),
ty AS (
    SELECT *,
           json_type(p, '$.user_id') AS t_user, json_type(p, '$.window_start') AS t_ws,
           json_type(p, '$.window_end') AS t_we, json_type(p, '$.total_amount_60s') AS t_amt,
           json_type(p, '$.transaction_count_60s') AS t_cnt,
           json_type(p, '$.distinct_devices_60s') AS t_dev,
           json_type(p, '$.geo_spread_km') AS t_geo, json_type(p, '$.risk_score') AS t_score,
           json_type(p, '$.reason') AS t_reason
    FROM t
),
v AS (
    SELECT *,
           CASE WHEN t_user = 'VARCHAR' THEN json_extract_string(p, '$.user_id') END AS user_id,
           CASE WHEN t_ws = 'VARCHAR' THEN coalesce(
               try_strptime(json_extract_string(p, '$.window_start'), '%Y-%m-%dT%H:%M:%S.%gZ'),
               try_strptime(json_extract_string(p, '$.window_start'), '%Y-%m-%d %H:%M:%S')) END AS ws,
           CASE WHEN t_we = 'VARCHAR' THEN coalesce(
               try_strptime(json_extract_string(p, '$.window_end'), '%Y-%m-%dT%H:%M:%S.%gZ'),
               try_strptime(json_extract_string(p, '$.window_end'), '%Y-%m-%d %H:%M:%S')) END AS we,
           CASE WHEN t_amt IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract(p, '$.total_amount_60s') AS DOUBLE) END AS total_amount,
           CASE WHEN t_cnt IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(p, '$.transaction_count_60s') AS BIGINT) END AS transaction_count,
           CASE WHEN t_dev IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(p, '$.distinct_devices_60s') AS BIGINT) END AS distinct_devices,
           CASE WHEN t_geo IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract(p, '$.geo_spread_km') AS DOUBLE) END AS geo_spread_km,
           CASE WHEN t_score IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract(p, '$.risk_score') AS DOUBLE) END AS risk_score,
           CASE WHEN t_reason = 'VARCHAR' THEN json_extract_string(p, '$.reason') END AS reason
    FROM ty
)
SELECT kafka_partition, kafka_offset, received_at, user_id,
       to_timestamp(epoch(ws)) AS window_start, to_timestamp(epoch(we)) AS window_end,
       total_amount, transaction_count, distinct_devices, geo_spread_km, risk_score, reason,
       CASE WHEN NOT is_obj THEN 'malformed_json'
            WHEN t_user IS NULL OR t_ws IS NULL OR t_we IS NULL OR t_amt IS NULL OR t_cnt IS NULL
              OR t_dev IS NULL OR t_geo IS NULL OR t_score IS NULL OR t_reason IS NULL
            THEN 'missing_field'
            WHEN user_id IS NULL OR NOT regexp_full_match(user_id, '[A-Za-z0-9_-]{1,80}')
              OR ws IS NULL OR we IS NULL OR total_amount IS NULL OR transaction_count IS NULL
              OR distinct_devices IS NULL OR geo_spread_km IS NULL OR risk_score IS NULL
              OR reason IS NULL
            THEN 'bad_value'
            WHEN reason NOT IN ('impossible_travel', 'structuring_burst', 'device_fanout',
                                'high_amount_and_velocity', 'high_amount',
                                'high_transaction_velocity')
            THEN 'unknown_reason'
       END AS error
FROM v
