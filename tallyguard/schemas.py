"""Declared schemas and the fixed vocabulary of the quality rules."""

from __future__ import annotations

from pyspark.sql import types as T

# Money as delivered: at most 99,999,999.99.
ORDER_VALUE_TYPE = T.DecimalType(10, 2)
# Sums of order values; wide enough that no realistic total overflows.
MONEY_TOTAL_TYPE = T.DecimalType(20, 2)

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("client_id", T.LongType(), True),
        T.StructField("value", ORDER_VALUE_TYPE, True),
    ]
)

CLIENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
    ]
)

# One physical line of a delivered JSON Lines file.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
)

CLIENT_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("client_name", T.StringType(), True),
        T.StructField("order_count", T.LongType(), True),
        T.StructField("total_value", MONEY_TOTAL_TYPE, True),
    ]
)

# Rule labels, one per quality rule, in the order the rules are declared.
NULL_ID = "null_id"
NULL_CLIENT = "null_client"
NULL_VALUE = "null_value"
NON_POSITIVE_VALUE = "non_positive_value"
CONFLICTING_CLIENT = "conflicting_client"
REPEATED_PAIR = "repeated_pair"
ORPHAN_CLIENT = "orphan_client"

RULE_LABELS = (
    NULL_ID,
    NULL_CLIENT,
    NULL_VALUE,
    NON_POSITIVE_VALUE,
    CONFLICTING_CLIENT,
    REPEATED_PAIR,
    ORPHAN_CLIENT,
)
