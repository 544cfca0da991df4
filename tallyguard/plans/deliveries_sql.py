"""Reference SQL for the reports over the raw deliveries.

The JSON lines are read here with DuckDB's JSON functions and the reading
rules spelled out one by one, independently of Spark's reader:

* empty or whitespace-only lines give no record;
* a line that is not JSON, or not an object or an array of objects, gives
  one record with every field null;
* an object gives one record, an array one record per object;
* id and client_id take JSON integers only;
* value takes a JSON number, or a string after dropping every comma, when it
  is a plain decimal numeral (optionally signed, with an optional exponent);
  it is rounded half away from zero to cents, and null if that needs more
  than ten digits.

The typed-table report SQL then runs over the parsed records, which shadow
the typed table names.
"""

from tallyguard.plans.batch_sql import REPORT_CTE, RULES_CTE, STATS_CTE, TOTALS_CTE, VALID_CTE

_NUMERAL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _lines(table: str) -> str:
    return f"""
{table}_lines AS (
  SELECT file_name, line_no, line, landed_at,
         regexp_full_match(line, '\\s*') AS blank,
         CASE WHEN regexp_full_match(line, '\\s*') THEN NULL
              WHEN NOT json_valid(line) THEN NULL
              WHEN json_type(line) = 'OBJECT' THEN [CAST(line AS JSON)]
              WHEN json_type(line) = 'ARRAY'
                   AND len(list_filter(json_extract(line, '$[*]'),
                                       lambda x: json_type(x) IS DISTINCT FROM 'OBJECT')) = 0
                THEN json_extract(line, '$[*]')
         END AS objs
  FROM {table}),
{table}_classified AS (
  SELECT *, NOT blank AND objs IS NULL AS not_json FROM {table}_lines),
{table}_objects AS (
  SELECT file_name, line_no, NULL::JSON AS j FROM {table}_classified WHERE not_json
  UNION ALL
  SELECT file_name, line_no, unnest(objs) AS j FROM {table}_classified WHERE objs IS NOT NULL)"""


def _int_field(name: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{name}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(j, '$.{name}') AS BIGINT) END")


_VALUE_TEXT = """CASE WHEN json_type(j, '$.value') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
            THEN json_extract_string(j, '$.value')
          WHEN json_type(j, '$.value') = 'VARCHAR'
            THEN replace(json_extract_string(j, '$.value'), ',', '') END"""

_VALUE = f"""CASE WHEN regexp_full_match({_VALUE_TEXT}, {_NUMERAL})
       THEN TRY_CAST(TRY_CAST({_VALUE_TEXT} AS DECIMAL(38,10)) AS DECIMAL(10,2)) END"""

_NAME = """CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name')
       WHEN json_type(j, '$.name') IS NULL OR json_type(j, '$.name') = 'NULL' THEN NULL
       ELSE CAST(json_extract(j, '$.name') AS VARCHAR) END"""

ORDER_RECORDS_CTE = f"""{_lines("order_json")},
order_records AS (
  SELECT file_name, line_no, j,
         {_int_field("id")} AS id, {_int_field("client_id")} AS client_id, {_VALUE} AS value
  FROM order_json_objects)"""

CLIENT_RECORDS_CTE = f"""{_lines("client_json")},
client_records AS (
  SELECT file_name, line_no, j, {_int_field("id")} AS id, {_NAME} AS name
  FROM client_json_objects)"""

_BOOKS = f"""{ORDER_RECORDS_CTE}, {CLIENT_RECORDS_CTE},
order_book AS (SELECT id, client_id, value FROM order_records),
client_book AS (SELECT id, name FROM client_records)"""


def _bad(field: str) -> str:
    return (f"(json_type(j, '$.{field}') IS NOT NULL AND json_type(j, '$.{field}') <> 'NULL' "
            f"AND {field} IS NULL)")


JSON_SCAN_ORDERS = f"WITH {ORDER_RECORDS_CTE} SELECT id, client_id, value FROM order_records"

JSON_SCAN_CLIENTS = f"WITH {CLIENT_RECORDS_CTE} SELECT id, name FROM client_records"

ORDER_JSON_INGEST = f"""
WITH {ORDER_RECORDS_CTE}
SELECT r.file_name, r.line_no, r.id, r.client_id, r.value
FROM order_records r JOIN order_json_classified c USING (file_name, line_no)
WHERE NOT c.not_json"""

CLIENT_JSON_INGEST = f"""
WITH {CLIENT_RECORDS_CTE}
SELECT r.file_name, r.line_no, r.id, r.name
FROM client_records r JOIN client_json_classified c USING (file_name, line_no)
WHERE NOT c.not_json"""

ORDER_JSON_REJECTS = f"""
WITH {ORDER_RECORDS_CTE},
bad AS (SELECT DISTINCT file_name, line_no FROM order_records
        WHERE j IS NOT NULL AND ({_bad("id")} OR {_bad("client_id")} OR {_bad("value")}))
SELECT c.file_name, c.line_no, c.line,
       CASE WHEN c.not_json THEN 'not_json' ELSE 'bad_field' END AS problem
FROM order_json_classified c LEFT JOIN bad b USING (file_name, line_no)
WHERE c.not_json OR b.line_no IS NOT NULL"""

CLIENT_JSON_REJECTS = f"""
WITH {CLIENT_RECORDS_CTE},
bad AS (SELECT DISTINCT file_name, line_no FROM client_records
        WHERE j IS NOT NULL AND ({_bad("id")} OR {_bad("name")}))
SELECT c.file_name, c.line_no, c.line,
       CASE WHEN c.not_json THEN 'not_json' ELSE 'bad_field' END AS problem
FROM client_json_classified c LEFT JOIN bad b USING (file_name, line_no)
WHERE c.not_json OR b.line_no IS NOT NULL"""

FILE_LOAD_SUMMARY = f"""
WITH {ORDER_RECORDS_CTE},
bad AS (SELECT DISTINCT file_name, line_no FROM order_records
        WHERE j IS NOT NULL AND ({_bad("id")} OR {_bad("client_id")} OR {_bad("value")})),
recs AS (SELECT file_name, count(*) AS n FROM order_records GROUP BY file_name)
SELECT c.file_name,
       CAST(max(c.landed_at) AS TIMESTAMP) AS landed_at,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE c.blank) AS BIGINT) AS empty_lines,
       CAST(coalesce(any_value(r.n), 0) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE c.not_json) AS BIGINT) AS not_json_lines,
       CAST(count(*) FILTER (WHERE NOT c.not_json AND b.line_no IS NOT NULL) AS BIGINT)
         AS bad_field_lines
FROM order_json_classified c
LEFT JOIN bad b USING (file_name, line_no)
LEFT JOIN recs r ON r.file_name = c.file_name
GROUP BY c.file_name"""

QUALITY_REPORT_FROM_JSON = f"""
WITH {_BOOKS}, {RULES_CTE}, {REPORT_CTE}
SELECT id, reasons FROM report ORDER BY id ASC NULLS LAST"""

VALID_ORDERS_FROM_JSON = f"WITH {_BOOKS}, {VALID_CTE} SELECT * FROM valid"

CLIENT_TOTALS_FROM_JSON = f"""
WITH {_BOOKS}, {TOTALS_CTE} SELECT * FROM ct ORDER BY total_value DESC"""

STATISTICS_FROM_JSON = f"WITH {_BOOKS}, {STATS_CTE} SELECT * FROM stats"

FIVE_REPORTS_FROM_JSON = f"""
WITH {_BOOKS}, {RULES_CTE}, {REPORT_CTE}, {STATS_CTE}
SELECT 'quality_report' AS report, CAST(count(*) AS BIGINT) AS row_count FROM report
UNION ALL SELECT 'client_totals', CAST(count(*) AS BIGINT) FROM ct
UNION ALL SELECT 'total_statistics_exact', CAST(count(*) AS BIGINT) FROM stats
UNION ALL SELECT 'clients_above_mean', CAST(count(*) AS BIGINT)
  FROM ct, stats WHERE ct.total_value > stats.mean_value
UNION ALL SELECT 'clients_in_percentile_band', CAST(count(*) AS BIGINT)
  FROM ct, stats WHERE ct.total_value BETWEEN stats.p10 AND stats.p90"""

RULE_SUMMARY_FROM_JSON = f"""
WITH {_BOOKS}, {RULES_CTE},
labels(reason) AS (VALUES ('null_id'), ('null_client'), ('null_value'), ('non_positive_value'),
                          ('conflicting_client'), ('repeated_pair'), ('orphan_client'))
SELECT l.reason,
       CAST(count(v.reason) AS BIGINT) AS findings,
       CAST(count(DISTINCT v.id) AS BIGINT) AS distinct_ids,
       CAST(count(v.reason) FILTER (WHERE v.id IS NULL) AS BIGINT) AS null_id_findings
FROM labels l LEFT JOIN violations v ON v.reason = l.reason
GROUP BY l.reason"""

CLIENT_TOTALS_BY_ID_FROM_JSON = f"""
WITH {_BOOKS}, {VALID_CTE},
by_client AS (SELECT client_id, count(*) AS n, sum(value) AS s FROM valid GROUP BY client_id)
SELECT c.id AS client_id,
       CAST(coalesce(b.n, 0) AS BIGINT) AS order_count,
       CAST(coalesce(b.s, 0) AS DECIMAL(20,2)) AS total_value,
       CAST(count(*) AS BIGINT) AS records
FROM client_book c LEFT JOIN by_client b ON c.id = b.client_id
WHERE c.id IS NOT NULL
GROUP BY c.id, b.n, b.s"""

DELIVERY_TIMELINESS = """
SELECT file_name,
       TRY_CAST(NULLIF(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE)
         AS business_day,
       CAST(max(landed_at) AS TIMESTAMP) AS landed_at,
       CAST(date_diff('day',
                      TRY_CAST(NULLIF(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '')
                           AS DATE),
                      CAST(CAST(max(landed_at) AS TIMESTAMP) AS DATE)) AS INTEGER) AS days_late,
       contains(file_name, '-resent') AS resent,
       CAST(count(*) AS BIGINT) AS lines
FROM order_json GROUP BY file_name"""

DAILY_DELIVERY_QUALITY = f"""
WITH {_BOOKS}, {VALID_CTE},
days AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(file_name, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '') AS DATE)
           AS business_day,
         count(DISTINCT file_name) AS files, count(*) AS lines
  FROM order_json GROUP BY 1),
recs AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(r.file_name, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '') AS DATE)
           AS business_day,
         count(*) AS records,
         count(v.id) AS accepted_records,
         sum(v.value) AS accepted_value
  FROM order_records r LEFT JOIN valid v ON r.id = v.id
  GROUP BY 1)
SELECT d.business_day,
       CAST(d.files AS BIGINT) AS files,
       CAST(d.lines AS BIGINT) AS lines,
       CAST(coalesce(r.records, 0) AS BIGINT) AS records,
       CAST(coalesce(r.accepted_records, 0) AS BIGINT) AS accepted_records,
       CAST(coalesce(r.records, 0) - coalesce(r.accepted_records, 0) AS BIGINT) AS rejected_records,
       CAST(coalesce(r.accepted_value, 0) AS DECIMAL(20,2)) AS accepted_value
FROM days d LEFT JOIN recs r ON d.business_day IS NOT DISTINCT FROM r.business_day"""

ACCEPTED_MONEY_BY_ARRIVAL_DAY = f"""
WITH {_BOOKS}, {VALID_CTE},
files AS (
  SELECT file_name,
         TRY_CAST(NULLIF(regexp_extract(file_name, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '')
                  AS DATE) AS business_day,
         CAST(CAST(max(landed_at) AS TIMESTAMP) AS DATE) AS arrival_day
  FROM order_json GROUP BY file_name)
SELECT f.business_day, f.arrival_day,
       CAST(count(*) AS BIGINT) AS accepted_records,
       CAST(sum(v.value) AS DECIMAL(20,2)) AS accepted_value
FROM order_records r JOIN valid v ON r.id = v.id JOIN files f ON f.file_name = r.file_name
GROUP BY f.business_day, f.arrival_day"""

CLIENT_DAILY_TOTALS = f"""
WITH {_BOOKS}, {VALID_CTE}
SELECT v.client_id,
       TRY_CAST(NULLIF(regexp_extract(r.file_name, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '')
                AS DATE) AS business_day,
       CAST(count(*) AS BIGINT) AS order_count, CAST(sum(v.value) AS DECIMAL(20,2)) AS total_value
FROM valid v JOIN order_records r ON r.id = v.id
GROUP BY ALL"""

CLIENT_NAME_HISTORY = """
WITH numbered AS (
  SELECT file_name, line_no, landed_at, CAST(line AS JSON) AS j
  FROM client_json WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), single AS (
  SELECT CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS id,
         json_extract_string(j, '$.name') AS name, landed_at,
         row_number() OVER (ORDER BY landed_at, file_name, line_no) AS place
  FROM numbered
), last AS (
  SELECT * FROM single WHERE id IS NOT NULL
  QUALIFY place = max(place) OVER (PARTITION BY id, landed_at)
), changed AS (
  SELECT *, name IS DISTINCT FROM lag(name) OVER w OR row_number() OVER w = 1 AS starts
  FROM last WINDOW w AS (PARTITION BY id ORDER BY landed_at)
)
SELECT id AS client_id, name, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY id ORDER BY landed_at) AS valid_to
FROM changed WHERE starts"""

RESENT_FILE_IMPACT = f"""
WITH {_BOOKS}, {VALID_CTE},
kept AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS rows
  FROM order_records WHERE id IS NOT NULL AND NOT ends_with(file_name, '-resent.jsonl')),
lost AS (
  SELECT id, value FROM kept
  WHERE rows = 1 AND value > 0 AND client_id IN (SELECT id FROM client_book WHERE id IS NOT NULL)
    AND id NOT IN (SELECT id FROM valid)),
files AS (
  SELECT file_name, list(line ORDER BY line_no) AS lines, list(line_no ORDER BY line_no) AS numbers
  FROM order_json GROUP BY file_name)
SELECT f.file_name,
       coalesce(f.lines = o.lines AND f.numbers = o.numbers, false) AS exact_copy,
       CAST(count(l.id) AS BIGINT) AS lost_orders,
       CAST(coalesce(sum(l.value), 0) AS DECIMAL(20,2)) AS lost_value
FROM files f
LEFT JOIN files o ON o.file_name = replace(f.file_name, '-resent.jsonl', '.jsonl')
LEFT JOIN (SELECT DISTINCT file_name, id FROM order_records) r ON r.file_name = f.file_name
LEFT JOIN lost l ON l.id = r.id
WHERE ends_with(f.file_name, '-resent.jsonl')
GROUP BY ALL"""

#: The rows of the five reports with the sum of their client totals.
REPORT_SUMS_FROM_JSON = f"""
WITH {_BOOKS}, {RULES_CTE}, {REPORT_CTE}, {STATS_CTE},
sums AS (
  SELECT 'quality_report' AS report, count(*) AS row_count, NULL AS value_sum FROM report
  UNION ALL SELECT 'client_totals', count(*), sum(total_value) FROM ct
  UNION ALL SELECT 'total_statistics_exact', count(*), NULL FROM stats
  UNION ALL SELECT 'clients_above_mean', count(*), sum(total_value) FROM ct, stats WHERE total_value > mean_value
  UNION ALL SELECT 'clients_in_percentile_band', count(*), sum(total_value)
    FROM ct, stats WHERE total_value BETWEEN p10 AND p90)
SELECT report, CAST(row_count AS BIGINT) AS row_count, CAST(value_sum AS DECIMAL(20,2)) AS value_sum FROM sums"""
