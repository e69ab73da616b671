WITH records AS (
    SELECT
        *,
        transaction_downlink_bytes::BIGINT AS down,
        transaction_uplink_bytes::BIGINT AS up,
        down + up AS total,
        start_time::DATE AS usage_date,
        date_trunc('hour', start_time) AS hour_start,
        date_trunc('minute', start_time) AS minute_start,
        CASE WHEN http_url IS NOT NULL THEN split_part(http_url, '/', 3) END AS domain_name,
        CASE WHEN http_content_type IS NOT NULL
            THEN regexp_replace(split_part(lower(http_content_type), ';', 1), '^"|"$', '', 'g')
        END AS content_type,
        coalesce(regexp_full_match(http_reply_code, '2[0-9][0-9]'), false) AS is_2xx
    FROM edr
),
-- Every lookup row whose key can match, and the distinct ones that have a category.
lookup_rows AS (
    SELECT content_type, category FROM content_types WHERE content_type <> ''
),
type_categories AS (
    SELECT DISTINCT * FROM lookup_rows WHERE category IS NOT NULL
),
category_records AS (
    SELECT * FROM records JOIN type_categories USING (content_type)
),
-- Every condition of the present rules, and the distinct ones with a name and an address.
listings AS (
    SELECT ggsn_name, condition.value AS ggsn_ip
    FROM (
        SELECT ggsn_name, unnest(rule.conditions) AS condition
        FROM (SELECT ggsn_name, unnest(rules) AS rule FROM gateways)
    )
),
gateway_addresses AS (
    SELECT DISTINCT * FROM listings WHERE ggsn_name IS NOT NULL AND ggsn_ip IS NOT NULL
),
gateway_records AS (
    SELECT * FROM records JOIN gateway_addresses USING (ggsn_ip)
),
audiences AS (
    SELECT DISTINCT domain_name, radius_user_name
    FROM records
    WHERE domain_name <> '' AND radius_user_name IS NOT NULL
),
domain_pairs AS (
    WITH sized AS (SELECT *, count(*) OVER (PARTITION BY domain_name) AS size FROM audiences)
    SELECT
        a.domain_name AS domain_a,
        b.domain_name AS domain_b,
        a.size AS audience_a,
        b.size AS audience_b,
        count(*) AS shared_subscribers,
        count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sized AS a JOIN sized AS b
        ON a.radius_user_name = b.radius_user_name AND a.domain_name < b.domain_name
    GROUP BY domain_a, domain_b, a.size, b.size
),
-- The staged lines with the values of their fields, null where these aren't valid.
staged_lines AS (
    SELECT
        * EXCLUDE (times, numbers),
        times[1] AS typed_start,
        times[2] AS typed_end,
        numbers[1] AS typed_down,
        numbers[2] AS typed_up,
        numbers[3] AS typed_code
    FROM (
        SELECT
            *,
            list_transform(
                [start_time, end_time],
                lambda field: CASE WHEN NOT regexp_matches(field, '^\d+/\d+/0000')
                    THEN try_strptime(
                        regexp_extract(field, '^(\d\d?/\d\d?/\d{4} \d\d?:\d\d?:\d\d?)(\D|$)', 1),
                        '%m/%d/%Y %H:%M:%S'
                    )
                END
            ) AS times,
            list_transform(
                [transaction_downlink_bytes, transaction_uplink_bytes, http_reply_code],
                lambda field: CASE WHEN regexp_full_match(field, '[+-]?[0-9]+')
                    THEN try_cast(field AS INTEGER)
                END
            ) AS numbers
        FROM edr_staging
    )
),
-- The first two fields of each non-blank line of the delivered CSV files.
delivered_lines AS (
    SELECT file_id, received_at, fields[1] AS content_type, fields[2] AS category
    FROM (
        SELECT
            file_id,
            received_at,
            list_transform(
                regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                lambda field: nullif(
                    CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END,
                    ''
                )
            ) AS fields
        FROM (
            SELECT *, unnest(regexp_split_to_array(ltrim(body, chr(65279)), '\r?\n')) AS line
            FROM content_type_files
        )
        WHERE trim(line, ' ') <> ''
    )
)
