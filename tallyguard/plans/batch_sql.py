"""Reference SQL for the reports over ``order_book`` and ``client_book``.

Plain, rule-by-rule SQL over the two tables registered as views under their
names.  It is written independently of the fused Spark plans (no shared
code, every rule on its own) and used in the tests to check them on DuckDB.
Money stays exact: means and positions are computed in integer cents.
"""

VALID_CTE = """
valid AS (
  SELECT o.id, o.client_id, o.value
  FROM order_book o
  JOIN (SELECT id FROM order_book WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1) s
    ON o.id = s.id
  WHERE o.client_id IS NOT NULL AND o.value IS NOT NULL AND o.value > 0
    AND o.client_id IN (SELECT id FROM client_book WHERE id IS NOT NULL)
)"""

RULES_CTE = """
r_null_id AS (SELECT id, 'null_id' AS reason FROM order_book WHERE id IS NULL),
r_null_client AS (SELECT id, 'null_client' AS reason FROM order_book WHERE client_id IS NULL),
r_null_value AS (SELECT id, 'null_value' AS reason FROM order_book WHERE value IS NULL),
r_non_positive AS (SELECT id, 'non_positive_value' AS reason FROM order_book WHERE value <= 0),
r_conflicting AS (
  SELECT id, 'conflicting_client' AS reason FROM order_book WHERE id IS NOT NULL
  GROUP BY id HAVING count(DISTINCT client_id) > 1),
r_repeated AS (
  SELECT id, 'repeated_pair' AS reason FROM order_book WHERE id IS NOT NULL
  GROUP BY id, client_id HAVING count(*) > 1),
r_orphan AS (
  SELECT o.id, 'orphan_client' AS reason FROM order_book o
  WHERE o.client_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM client_book c WHERE c.id = o.client_id)),
violations AS (
  SELECT * FROM r_null_id UNION ALL SELECT * FROM r_null_client
  UNION ALL SELECT * FROM r_null_value UNION ALL SELECT * FROM r_non_positive
  UNION ALL SELECT * FROM r_conflicting UNION ALL SELECT * FROM r_repeated
  UNION ALL SELECT * FROM r_orphan)"""

REPORT_CTE = """
report AS (
  SELECT id, array_to_string(list_sort(list_distinct(list(reason))), '; ') AS reasons
  FROM violations GROUP BY id)"""

TOTALS_CTE = f"""{VALID_CTE},
by_client AS (SELECT client_id, count(*) AS n, sum(value) AS s FROM valid GROUP BY client_id),
ct AS (
  SELECT c.name AS client_name,
         CAST(coalesce(b.n, 0) AS BIGINT) AS order_count,
         CAST(coalesce(b.s, 0) AS DECIMAL(20,2)) AS total_value
  FROM client_book c LEFT JOIN by_client b ON c.id = b.client_id)"""

# Mean: exact sum / n rounded half up to six places, then to cents.
# Percentiles: the value at position max(1, ceil(p * n)) in ascending order.
STATS_CTE = f"""{TOTALS_CTE},
agg AS (SELECT sum(CAST(total_value * 100 AS HUGEINT)) AS s, count(*) AS n FROM ct),
ranked AS (SELECT total_value AS v, row_number() OVER (ORDER BY total_value) AS rn FROM ct),
stats AS (
  SELECT
    CASE WHEN n = 0 THEN NULL ELSE
      CAST(CAST(((s * 20000 + n) // (2 * n) + 5000) // 10000 AS DECIMAL(38,0)) * 0.01
           AS DECIMAL(20,2)) END AS mean_value,
    (SELECT v FROM ranked WHERE rn = greatest(1, CAST(ceil(0.5 * n) AS BIGINT))) AS median_value,
    (SELECT v FROM ranked WHERE rn = greatest(1, CAST(ceil(0.1 * n) AS BIGINT))) AS p10,
    (SELECT v FROM ranked WHERE rn = greatest(1, CAST(ceil(0.9 * n) AS BIGINT))) AS p90
  FROM agg)"""

RULE_NULL_ID = f"WITH {RULES_CTE} SELECT * FROM r_null_id"
RULE_NULL_CLIENT = f"WITH {RULES_CTE} SELECT * FROM r_null_client"
RULE_NULL_VALUE = f"WITH {RULES_CTE} SELECT * FROM r_null_value"
RULE_NON_POSITIVE_VALUE = f"WITH {RULES_CTE} SELECT * FROM r_non_positive"
RULE_CONFLICTING_CLIENT = f"WITH {RULES_CTE} SELECT * FROM r_conflicting"
RULE_REPEATED_PAIR = f"WITH {RULES_CTE} SELECT * FROM r_repeated"
RULE_ORPHAN_CLIENT = f"WITH {RULES_CTE} SELECT * FROM r_orphan"
VIOLATIONS_LONG = f"WITH {RULES_CTE} SELECT * FROM violations"

ORPHANS_INCLUDING_NULL = """
SELECT o.id, 'orphan_client' AS reason FROM order_book o
WHERE NOT EXISTS (SELECT 1 FROM client_book c WHERE c.id = o.client_id)"""

RULE_SUMMARY = f"""
WITH {RULES_CTE},
labels(reason) AS (VALUES ('null_id'), ('null_client'), ('null_value'), ('non_positive_value'),
                          ('conflicting_client'), ('repeated_pair'), ('orphan_client'))
SELECT l.reason,
       CAST(count(v.reason) AS BIGINT) AS findings,
       CAST(count(DISTINCT v.id) AS BIGINT) AS distinct_ids,
       CAST(count(v.reason) FILTER (WHERE v.id IS NULL) AS BIGINT) AS null_id_findings
FROM labels l LEFT JOIN violations v ON v.reason = l.reason
GROUP BY l.reason"""

QUALITY_REPORT = f"""
WITH {RULES_CTE}, {REPORT_CTE}
SELECT id, reasons FROM report ORDER BY id ASC NULLS LAST"""

QUALITY_FLAGS_WIDE = f"""
WITH {RULES_CTE}, ids AS (SELECT DISTINCT id FROM order_book)
SELECT i.id,
  {", ".join(
      f"coalesce(bool_or(v.reason = '{label}'), false) AS {label}"
      for label in ("null_id", "null_client", "null_value", "non_positive_value",
                    "conflicting_client", "repeated_pair", "orphan_client"))}
FROM ids i LEFT JOIN violations v ON v.id IS NOT DISTINCT FROM i.id
GROUP BY i.id"""

VALID_ORDERS = f"WITH {VALID_CTE} SELECT * FROM valid"

ID_DISPOSITION = f"""
WITH {VALID_CTE}
SELECT o.id,
       CASE WHEN o.id IN (SELECT id FROM valid) THEN 'valid' ELSE 'rejected' END AS status,
       CAST(count(*) AS BIGINT) AS row_count
FROM order_book o WHERE o.id IS NOT NULL GROUP BY o.id"""

REJECTED_ORDER_ROWS = f"""
WITH {RULES_CTE}, {REPORT_CTE}
SELECT o.id, o.client_id, o.value, r.reasons
FROM order_book o JOIN report r ON o.id IS NOT DISTINCT FROM r.id"""

AUDIT_WITH_CHOSEN_RULES = f"""
WITH {RULES_CTE},
chosen AS (
  SELECT id, reason FROM violations WHERE reason <> 'non_positive_value'
  UNION ALL SELECT id, 'large_value' FROM order_book WHERE value > 5000),
found AS (
  SELECT id, array_to_string(list_sort(list_distinct(list(reason))), '; ') AS reasons FROM chosen GROUP BY id)
SELECT o.id, o.client_id, o.value, f.reasons IS NULL AS accepted, f.reasons
FROM order_book o LEFT JOIN found f ON o.id IS NOT DISTINCT FROM f.id"""

FILTER_COMPLETE_POSITIVE = """
SELECT id, client_id, value FROM order_book
WHERE id IS NOT NULL AND client_id IS NOT NULL AND value IS NOT NULL AND value > 0"""

KEEP_SINGLETON_IDS = """
SELECT o.id, o.client_id, o.value FROM order_book o
WHERE o.id IN (SELECT id FROM order_book WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)"""

KEEP_KNOWN_CLIENTS = """
SELECT o.id, o.client_id, o.value FROM order_book o
WHERE o.client_id IN (SELECT id FROM client_book WHERE id IS NOT NULL)"""

DUPLICATE_ID_COUNTS = """
SELECT id, 'duplicate_id' AS reason, CAST(count(*) AS BIGINT) AS occurrences
FROM order_book GROUP BY id HAVING count(*) > 1"""

DEDUP_KEEP_ONE = """
SELECT id, client_id, value FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY value DESC NULLS LAST, client_id ASC NULLS LAST) AS rn
  FROM order_book) WHERE rn = 1"""

ORPHAN_CLIENT_IDS = """
SELECT o.client_id,
       CAST(count(*) AS BIGINT) AS order_rows,
       CAST(count(DISTINCT o.id) AS BIGINT) AS distinct_order_ids,
       CAST(sum(o.value) AS DECIMAL(20,2)) AS value_sum
FROM order_book o
WHERE o.client_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM client_book c WHERE c.id = o.client_id)
GROUP BY o.client_id"""

CLIENT_KEY_REPORT = """
SELECT id,
       CASE WHEN id IS NULL THEN 'null_client_id' ELSE 'repeated_client_id' END AS reason,
       CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT name) AS BIGINT) AS distinct_names
FROM client_book GROUP BY id HAVING id IS NULL OR count(*) > 1"""

ORDERS_WITH_CLIENT_NAME = """
SELECT o.id, o.client_id, o.value, c.name AS client_name
FROM order_book o JOIN client_book c ON o.client_id = c.id"""

TOTALS_BY_CLIENT_ID = f"""
WITH {VALID_CTE}
SELECT client_id, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(value) AS DECIMAL(20,2)) AS total_value
FROM valid GROUP BY client_id"""

CLIENT_TOTALS = f"WITH {TOTALS_CTE} SELECT * FROM ct ORDER BY total_value DESC"

CLIENT_TOTALS_BY_ID = f"""
WITH {VALID_CTE},
by_client AS (SELECT client_id, count(*) AS n, sum(value) AS s FROM valid GROUP BY client_id)
SELECT c.id AS client_id,
       CAST(coalesce(b.n, 0) AS BIGINT) AS order_count,
       CAST(coalesce(b.s, 0) AS DECIMAL(20,2)) AS total_value,
       CAST(count(*) AS BIGINT) AS records
FROM client_book c LEFT JOIN by_client b ON c.id = b.client_id
WHERE c.id IS NOT NULL
GROUP BY c.id, b.n, b.s"""

IDLE_CLIENTS = f"""
WITH {VALID_CTE}
SELECT c.id AS client_id, c.name AS client_name FROM client_book c
WHERE c.id IS NULL OR c.id NOT IN (SELECT client_id FROM valid)"""

TOTAL_OVERFLOW_CLIENTS = f"""
WITH {VALID_CTE}
SELECT client_id, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(value) AS DECIMAL(20,2)) AS total_value
FROM valid GROUP BY client_id HAVING sum(value) >= 1000000000"""

CLIENT_REJECTION_COUNTS = f"""
WITH {VALID_CTE},
rows_ AS (SELECT client_id, count(*) AS n FROM order_book WHERE client_id IS NOT NULL GROUP BY client_id),
ok AS (SELECT client_id, count(*) AS n FROM valid GROUP BY client_id)
SELECT r.client_id,
       CAST(r.n AS BIGINT) AS order_rows,
       CAST(coalesce(ok.n, 0) AS BIGINT) AS valid_rows,
       CAST(r.n - coalesce(ok.n, 0) AS BIGINT) AS rejected_rows,
       r.client_id IN (SELECT id FROM client_book WHERE id IS NOT NULL) AS known
FROM rows_ r LEFT JOIN ok ON r.client_id = ok.client_id"""

ACTIVE_CLIENT_TOTALS = f"""
WITH kept AS ({DEDUP_KEEP_ONE}),
pairs AS (SELECT DISTINCT id, name FROM client_book WHERE id IS NOT NULL)
SELECT p.id AS client_id, p.name AS client_name,
       CAST(count(k.id) AS BIGINT) AS order_count,
       CAST(sum(k.value) AS DECIMAL(20,2)) AS total_value
FROM pairs p JOIN kept k ON k.client_id = p.id
GROUP BY p.id, p.name"""

TOTAL_STATISTICS_EXACT = f"WITH {STATS_CTE} SELECT * FROM stats"

STATISTICS_LONG = f"""
WITH {STATS_CTE}
SELECT 'mean_value' AS metric, CAST(mean_value AS DOUBLE) AS value FROM stats
UNION ALL SELECT 'median_value', CAST(median_value AS DOUBLE) FROM stats
UNION ALL SELECT 'p10', CAST(p10 AS DOUBLE) FROM stats
UNION ALL SELECT 'p90', CAST(p90 AS DOUBLE) FROM stats"""

CLIENTS_ABOVE_MEAN = f"""
WITH {STATS_CTE}
SELECT ct.* FROM ct, stats WHERE ct.total_value > stats.mean_value
ORDER BY total_value DESC, client_name ASC NULLS FIRST"""

CLIENTS_IN_PERCENTILE_BAND = f"""
WITH {STATS_CTE}
SELECT ct.* FROM ct, stats WHERE ct.total_value BETWEEN stats.p10 AND stats.p90
ORDER BY total_value DESC, client_name ASC NULLS FIRST"""

CLIENTS_ABOVE_RAW_MEAN = f"""
WITH {STATS_CTE}
SELECT ct.* FROM ct, agg WHERE CAST(ct.total_value * 100 AS HUGEINT) * agg.n > agg.s
ORDER BY total_value"""

SEGMENT_MEMBERSHIP = f"""
WITH {STATS_CTE}
SELECT ct.*,
       coalesce(ct.total_value > stats.mean_value, false) AS above_mean,
       coalesce(ct.total_value BETWEEN stats.p10 AND stats.p90, false) AS in_band
FROM ct, stats"""

TOP_CLIENTS = f"""
WITH {TOTALS_CTE}
SELECT CAST(row_number() OVER (
         ORDER BY total_value DESC, client_name ASC NULLS FIRST, order_count DESC) AS BIGINT)
         AS position,
       client_name, order_count, total_value
FROM ct
ORDER BY position LIMIT 20"""

LOWEST_IN_SEGMENT = f"""
WITH {STATS_CTE},
seg AS (
  SELECT 'above_mean' AS segment, ct.* FROM ct, stats WHERE ct.total_value > stats.mean_value
  UNION ALL
  SELECT 'in_band', ct.* FROM ct, stats WHERE ct.total_value BETWEEN stats.p10 AND stats.p90),
seg_ranked AS (
  SELECT segment,
         CAST(row_number() OVER (PARTITION BY segment
           ORDER BY total_value ASC, client_name ASC NULLS FIRST, order_count ASC) AS BIGINT)
           AS position,
         client_name, order_count, total_value
  FROM seg)
SELECT * FROM seg_ranked WHERE position <= 10"""

REPORT_SINK_ROUNDTRIP = f"WITH {TOTALS_CTE} SELECT * FROM ct"

FIVE_REPORTS = f"""
WITH {RULES_CTE}, {REPORT_CTE}, {STATS_CTE}
SELECT 'quality_report' AS report, CAST(count(*) AS BIGINT) AS row_count FROM report
UNION ALL SELECT 'client_totals', CAST(count(*) AS BIGINT) FROM ct
UNION ALL SELECT 'total_statistics_exact', CAST(count(*) AS BIGINT) FROM stats
UNION ALL SELECT 'clients_above_mean', CAST(count(*) AS BIGINT)
  FROM ct, stats WHERE ct.total_value > stats.mean_value
UNION ALL SELECT 'clients_in_percentile_band', CAST(count(*) AS BIGINT)
  FROM ct, stats WHERE ct.total_value BETWEEN stats.p10 AND stats.p90"""

VALID_ORDERS_WITH_QUARANTINE = f"""
WITH {VALID_CTE}
SELECT 'valid_orders' AS target, CAST(count(*) AS BIGINT) AS row_count,
       CAST(sum(value) AS DECIMAL(20,2)) AS value_sum FROM valid
UNION ALL
SELECT 'rejected_order_rows', CAST(count(*) AS BIGINT), CAST(sum(o.value) AS DECIMAL(20,2))
FROM order_book o
WHERE o.id IS NULL OR o.id NOT IN (SELECT id FROM valid)"""

REJECTED_MONEY_BY_REASON = f"""
WITH {RULES_CTE}, {REPORT_CTE},
rejected AS (
  SELECT o.value, r.reasons FROM order_book o JOIN report r ON o.id IS NOT DISTINCT FROM r.id),
per_reason AS (
  SELECT unnest(string_split(reasons, '; ')) AS reason, value FROM rejected),
labels(reason) AS (VALUES ('null_id'), ('null_client'), ('null_value'), ('non_positive_value'),
                          ('conflicting_client'), ('repeated_pair'), ('orphan_client'))
SELECT l.reason,
       CAST(count(p.reason) AS BIGINT) AS order_rows,
       CAST(coalesce(sum(p.value), 0) AS DECIMAL(20,2)) AS value_sum
FROM labels l LEFT JOIN per_reason p ON p.reason = l.reason
GROUP BY l.reason"""

CLIENT_NAME_VARIANTS = """
SELECT id AS client_id,
       CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT name) AS BIGINT) AS distinct_names,
       CAST(count(DISTINCT lower(trim(name, ' '))) AS BIGINT) AS distinct_normalized_names,
       CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_names,
       count(DISTINCT name) > 1 AND count(DISTINCT lower(trim(name, ' '))) = 1 AS cosmetic_only
FROM client_book WHERE id IS NOT NULL
GROUP BY id HAVING count(*) > 1"""
