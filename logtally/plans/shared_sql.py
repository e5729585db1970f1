"""DuckDB common table expressions (CTEs) shared by the validation queries."""

HITS = "hit AS (SELECT seq, ts, url FROM search_log WHERE ts IS NOT NULL AND url IS NOT NULL)"

BOTH_LOGS = """hit AS (
    FROM (SELECT 'site' AS log_name, * FROM search_log UNION ALL SELECT 'gateway', * FROM gateway_log)
    WHERE ts IS NOT NULL AND url IS NOT NULL
)"""

DAILY_HITS = f"{HITS}, daily AS (SELECT ts::DATE AS hit_day, url, count(*) AS hits FROM hit GROUP BY ALL)"

HOURS_OF_ACTIVE_DAYS = f"""{HITS},
hourly AS (
    SELECT hour_start, count(url) AS hits, count(DISTINCT url) AS distinct_urls
    FROM (
        SELECT unnest(range(midnight, midnight + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS hour_start
        FROM (SELECT DISTINCT ts::DATE::TIMESTAMP AS midnight FROM hit)
    ) LEFT JOIN hit ON date_trunc('hour', ts) = hour_start
    GROUP BY ALL
)"""

# Parse raw log lines: `line` has every line with its rejection reason, `kept` the valid ones with timestamp and URL.
LINES = r"""
line_text AS (
    SELECT *, try(decode(unhex(regexp_replace(hex(raw_line), '0D$', '')))) AS line_text,
           row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no
    FROM log_lines
),
line_fields AS (
    SELECT *, string_split(line_text, chr(9)) AS fields, string_split(fields[1], ' ') AS tokens FROM line_text
),
line_numbers AS (
    SELECT *, [[if(regexp_full_match(part, '\+?[0-9]+'), coalesce(try_cast(part AS UINTEGER), 0), 0)::BIGINT
                FOR part IN parts]
               FOR parts IN [string_split(tokens[1], '-'), string_split(coalesce(tokens[2], '0:0:0'), ':')]] AS numbers
    FROM line_fields
),
line AS (
    SELECT *, numbers[1] AS d, numbers[2] AS c,
           CASE WHEN d[1] BETWEEN 1 AND 9999 THEN try(make_date(d[1], d[2], d[3])) END AS line_day,
           CASE WHEN line_text IS NULL THEN 'bad_encoding'
                WHEN len(fields) < 2 THEN 'missing_url'
                WHEN line_day IS NULL THEN 'bad_date'
                WHEN len(c) < 3 OR c[1] > 23 OR c[2] > 59 OR c[3] > 59 THEN 'bad_time' END AS reason
    FROM line_numbers
),
kept AS (
    SELECT line_id, file_name, fields, line_day + to_seconds(c[1] * 3600 + c[2] * 60 + c[3]) AS ts,
           epoch(ts)::BIGINT AS epoch_s, fields[2] AS url
    FROM line WHERE reason IS NULL
)"""

# Parse API requests: `period` has the time bounds of each requested prefix, `request` the deduplicated requests.
REQUESTS = """
request_segments AS (
    SELECT DISTINCT request_id, received_at, string_split(replace(request_path, '%20', ' '), '/') AS segments,
           string_split(segments[-1], '?') AS pieces, CASE WHEN len(segments) > 1 THEN pieces[1] END AS prefix
    FROM api_requests
),
prefix_numbers AS (
    SELECT prefix,
           [[CASE WHEN regexp_full_match(part, '[+-]?[0-9]+') THEN try_cast(part AS BIGINT) & 4294967295 END
             FOR part IN parts]
            FOR parts IN [string_split(tokens[1], '-'), if(len(tokens) = 2, string_split(tokens[2], ':'), [])]
           ] AS numbers
    FROM (SELECT DISTINCT prefix, string_split(prefix, ' ') AS tokens FROM request_segments WHERE prefix IS NOT NULL)
),
prefix_start AS (
    SELECT prefix, numbers[1] AS d, numbers[2] || [0, 0, 0] AS c, len(d[:3]) + len(numbers[2][:3]) AS n_parts,
           CASE WHEN list_count(d || c) = len(d || c) AND d[1] BETWEEN 1 AND 9998
                     AND c[1] < 24 AND c[2] < 60 AND c[3] < 60
                THEN try(make_date(d[1], coalesce(d[2], 1), coalesce(d[3], 1)))
                     + to_seconds(c[1] * 3600 + c[2] * 60 + c[3])
           END AS lo
    FROM prefix_numbers
),
period AS (
    SELECT prefix, lo, lo + to_seconds([365 * 86400, day(last_day(lo)) * 86400, 86400, 3600, 60, 1][n_parts]) AS hi
    FROM prefix_start
),
request_status AS (
    SELECT *, string_split(pieces[2], '=')[-1] AS size_text,
           CASE WHEN prefix IS NULL THEN 'bad_path'
                WHEN segments[-1] = '' THEN 'empty'
                WHEN lo IS NULL THEN 'bad_period'
                WHEN segments[-2] NOT IN ('count', 'popular') THEN 'unknown_kind' ELSE 'ok' END AS status
    FROM request_segments LEFT JOIN period USING (prefix)
),
request AS (
    SELECT request_id, received_at, status, if(status = 'ok', segments[-2], NULL) AS kind,
           if(status = 'ok', lo, NULL) AS lo, if(status = 'ok', hi, NULL) AS hi,
           CASE WHEN kind IS DISTINCT FROM 'popular' THEN NULL
                WHEN size_text IS NULL THEN 0
                WHEN regexp_full_match(size_text, '[+-]?[0-9]+')
                THEN coalesce(try_cast(size_text AS BIGINT) & 4294967295, 1)
                ELSE 1 END AS top_n
    FROM request_status
)"""

# Compute the results and response body for each row of `request` from the `hit` table.
ANSWERS = """
range_url AS (
    SELECT lo, hi, url, count(*) AS hits,
           row_number() OVER (PARTITION BY lo, hi ORDER BY count(*) DESC, url) - 1 AS rank_no
    FROM (SELECT DISTINCT lo, hi FROM request) JOIN hit ON ts >= lo AND ts < hi
    GROUP BY lo, hi, url
),
count_answer AS (
    SELECT request_id, lo, hi, coalesce(n, 0) AS distinct_urls
    FROM request LEFT JOIN (SELECT lo, hi, count(*) AS n FROM range_url GROUP BY ALL) USING (lo, hi)
    WHERE kind = 'count'
),
popular_answer AS (
    SELECT request_id, rank_no, url, hits, count(*) OVER (PARTITION BY request_id) AS n_results
    FROM request JOIN range_url USING (lo, hi) WHERE rank_no < top_n
),
result_lines AS (
    SELECT request_id,
           string_agg(chr(9) || '   { "query": "' || url || '","count":"' || hits || '"}'
                      || if(rank_no + 1 < n_results, ',', '') || chr(10), '' ORDER BY rank_no) AS lines
    FROM popular_answer GROUP BY request_id
),
response AS (
    SELECT request.*,
           CASE WHEN kind = 'count' THEN '{ count: ' || distinct_urls || ' }' || chr(10)
                WHEN kind = 'popular' THEN concat('{', chr(10), chr(9), ' "queries": [', chr(10), lines,
                                                  chr(9), ']', chr(10), '}', chr(10))
                WHEN status IN ('empty', 'unknown_kind') THEN '' END AS body
    FROM request LEFT JOIN count_answer USING (request_id) LEFT JOIN result_lines USING (request_id)
)"""

# Add the normalized URL to each row of `hit`, and count hits per search phrase.
NORMAL_URLS = """
url_bytes AS (
    SELECT url, unhex(array_to_string([if(len(piece) = 3, piece[2:], hex(piece))
                                       FOR piece IN regexp_extract_all(url, '(?is)%[0-9a-f]{2}|.')], '')) AS bytes
    FROM (SELECT DISTINCT url FROM hit)
),
normal_hit AS (
    SELECT *, regexp_matches(normal_url, '^https?://') AS is_link
    FROM hit JOIN (
        SELECT url, trim(regexp_replace(translate(coalesce(try(decode(bytes)), url),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' +', ' ', 'g'), ' "') AS normal_url
        FROM url_bytes
    ) USING (url)
),
phrases AS (
    SELECT normal_url AS phrase, count(*) AS hits FROM normal_hit WHERE NOT is_link AND normal_url <> '' GROUP BY ALL
)"""

NORMAL_FORMS = f"{HITS}, {NORMAL_URLS}"
