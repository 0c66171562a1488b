"""DuckDB reference queries for the capture jobs, run against the ``capture_lines`` archive."""

from flowprep.functions.names import IDENTIFIER_HEADERS
from flowprep.plans.cleaning_sql import FEATURE_NAMES, strip_whitespace

_LATIN_1_TEXT = "array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(raw_line), '..')], '')"

# ``lines`` splits each line into fields; ``headers`` has one row per file and header field.
_LINES_AND_HEADERS_CTES = f"""
files AS (
    SELECT file_name, ends_with(file_name, '.csv') AS is_csv, bool_and(try(decode(raw_line)) IS NOT NULL) AS is_utf8
    FROM capture_lines GROUP BY file_name
),
lines AS (
    SELECT file_name, is_csv, line_no, line_no > 1 AND octet_length(raw_line) > 0 AS is_row,
           string_split(CASE WHEN is_utf8 THEN try(decode(raw_line)) ELSE {_LATIN_1_TEXT} END, ',') AS fields
    FROM capture_lines JOIN files USING (file_name)
),
header_fields AS (
    SELECT *, {strip_whitespace("raw_name")} AS bare_name,
           row_number() OVER (PARTITION BY file_name, bare_name ORDER BY column_no) - 1 AS repeats
    FROM (
        SELECT file_name, is_csv, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS raw_name
        FROM lines WHERE line_no = 1
    )
),
headers AS (
    SELECT file_name, is_csv, column_no, raw_name,
           CASE repeats WHEN 0 THEN bare_name ELSE bare_name || '.' || repeats END AS clean_name,
           replace(clean_name, ' ', '_') AS underscore_name,
           lower(replace(underscore_name, '.', '_')) AS table_name
    FROM header_fields
)
"""

# ``cells`` has one row per field of each CSV row, with its kind and, for finite numbers, its parsed value.
_CELLS_CTES = rf"""
{_LINES_AND_HEADERS_CTES},
cells AS (
    SELECT file_name, line_no, clean_name, underscore_name, table_name,
           CASE WHEN field IN ('', 'NaN') THEN 'missing'
                WHEN regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                    THEN CASE WHEN isfinite(try_cast(field AS DOUBLE)) THEN 'number' ELSE 'infinite' END
                WHEN regexp_full_match(field, ' *[+-]?(inf|Infinity) *') THEN 'infinite'
                ELSE 'text' END AS kind,
           CASE WHEN kind <> 'missing' THEN field END AS written,
           CASE WHEN kind = 'number' THEN try_cast(field AS DOUBLE) END AS number,
           CASE WHEN number = floor(number) THEN try_cast(number AS INT) END AS whole
    FROM (
        SELECT file_name, line_no, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS field
        FROM lines WHERE is_csv AND is_row
    ) JOIN headers USING (file_name, column_no)
)
"""

# ``typed`` has one row per CSV data row, with typed columns.
TYPED_ROWS_CTES = f"""
{_CELLS_CTES},
gathered AS (
    SELECT file_name, line_no,
           max(written) FILTER (table_name = 'flow_id') AS flow_id,
           max(written) FILTER (table_name = 'source_ip') AS source_ip,
           max(whole) FILTER (table_name = 'source_port') AS source_port,
           max(written) FILTER (table_name = 'destination_ip') AS destination_ip,
           max(whole) FILTER (table_name = 'destination_port') AS destination_port,
           max(whole) FILTER (table_name = 'protocol') AS protocol,
           max(written) FILTER (clean_name = 'Timestamp') AS started_text,
           {strip_whitespace("max(written) FILTER (clean_name = 'Label')")} AS label,
           map_from_entries(list((table_name, number)) FILTER (table_name IN {FEATURE_NAMES})) AS numbers
    FROM cells GROUP BY file_name, line_no
),
typed AS (
    SELECT * EXCLUDE (numbers), [numbers[name] FOR name IN {FEATURE_NAMES}] AS features,
           list_count(features) = len(features) AS is_valid
    FROM gathered
)
"""

INGEST_CAPTURE_FILES = (
    f"WITH {TYPED_ROWS_CTES} SELECT * EXCLUDE (line_no, is_valid) FROM typed"
)

FLOWS_BY_LABEL = f"""
WITH {_CELLS_CTES}
SELECT label, count(*) AS n_flows, min(started_at) AS first_started_at, max(started_at) AS last_started_at
FROM (
    SELECT max(written) FILTER (clean_name = 'Label') AS label,
           try_strptime(max(written) FILTER (clean_name = 'Timestamp'), ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M'])
               AS started_at
    FROM cells GROUP BY file_name, line_no
)
GROUP BY label
"""

FEATURE_RANGES_BY_CLASS = f"""
WITH {_CELLS_CTES},
labelled AS (SELECT file_name FROM headers WHERE is_csv AND clean_name = 'Label'),
features AS (
    SELECT DISTINCT clean_name FROM headers SEMI JOIN labelled USING (file_name)
    WHERE clean_name <> 'Label' AND clean_name NOT IN {IDENTIFIER_HEADERS}
),
kept AS (
    SELECT file_name, line_no, coalesce({strip_whitespace("max(written) FILTER (clean_name = 'Label')")}, 'nan') AS class_name
    FROM cells SEMI JOIN labelled USING (file_name)
    GROUP BY file_name, line_no
    HAVING count(number) FILTER (clean_name IN (FROM features)) = (SELECT count(*) FROM features)
)
SELECT class_name, clean_name AS feature, count(*) AS n_rows,
       min(number) AS minimum, max(number) AS maximum, avg(number) AS mean
FROM cells JOIN kept USING (file_name, line_no) SEMI JOIN features USING (clean_name)
GROUP BY ALL
"""

CAPTURE_FILE_MANIFEST = f"""
WITH {_LINES_AND_HEADERS_CTES},
shapes AS (
    SELECT file_name, count(*)::INT AS n_columns, bool_or(clean_name = 'Label') AS has_label,
           len({FEATURE_NAMES}) - count(DISTINCT table_name) FILTER (table_name IN {FEATURE_NAMES}) AS n_absent
    FROM headers GROUP BY file_name
)
SELECT file_name, is_csv, CASE WHEN is_utf8 THEN 'utf-8' ELSE 'latin-1' END AS encoding, n_columns,
       count(*) FILTER (is_row) AS n_rows,
       count(*) FILTER (is_row AND len(fields) < n_columns) AS n_short_rows,
       has_label, n_absent::INT AS n_absent_features, is_csv AND has_label AS usable
FROM files JOIN shapes USING (file_name) JOIN lines USING (file_name, is_csv)
GROUP BY file_name, is_csv, is_utf8, n_columns, has_label, n_absent
"""

NORMALIZE_HEADERS = f"""
WITH {_LINES_AND_HEADERS_CTES}
SELECT file_name, column_no::INT AS column_no, raw_name, clean_name, underscore_name,
       CASE WHEN clean_name = 'Label' THEN 'label'
            WHEN clean_name IN {IDENTIFIER_HEADERS} THEN 'identifier'
            ELSE 'feature' END AS role,
       CASE role WHEN 'feature' THEN row_number() OVER (PARTITION BY file_name, role ORDER BY column_no)::INT END
           AS feature_no
FROM headers WHERE is_csv
"""

PROFILE_CAPTURE_COLUMNS = f"""
WITH {_CELLS_CTES},
named AS (SELECT underscore_name, count(DISTINCT file_name) AS n_files FROM headers WHERE is_csv GROUP BY 1)
SELECT underscore_name AS column_name, n_files,
       count(*) FILTER (kind = 'number') AS n_number,
       count(*) FILTER (kind = 'infinite') AS n_infinite,
       (SELECT count(*) FROM lines WHERE is_csv AND is_row) - count(written) AS n_missing,
       count(*) FILTER (kind = 'text') AS n_text,
       n_text = 0 AND underscore_name <> 'Label' AS is_numeric
FROM named LEFT JOIN cells USING (underscore_name)
GROUP BY underscore_name, n_files
"""

CLEANING_AUDIT = f"""
WITH {TYPED_ROWS_CTES}
SELECT file_name,
       count(is_valid) AS n_read,
       count(*) FILTER (NOT is_valid) AS n_invalid,
       count(*) FILTER (is_valid AND label IS NULL) AS n_unlabelled,
       count(*) FILTER (is_valid AND label = 'BENIGN') AS n_benign,
       count(*) FILTER (is_valid AND label <> 'BENIGN') AS n_attack
FROM files LEFT JOIN typed USING (file_name)
WHERE is_csv
GROUP BY file_name
"""
