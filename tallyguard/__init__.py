"""tallyguard: data-quality checks and customer money reports on Spark.

The library reads client and order records (typed tables or raw JSON Lines),
checks the orders against seven declarative rules, reports every reason an
order id was rejected, and turns the accepted orders into per-client counts
and exact decimal totals, summary statistics and client segments.

Every operator is a function from DataFrames to a lazy DataFrame built from
Spark's own expressions, so Catalyst plans the whole job and the work runs on
the executors.  Jobs that write tables take their output folder as an argument.
"""

from tallyguard.schemas import (
    CLIENT_SCHEMA,
    LINE_SCHEMA,
    ORDER_SCHEMA,
    RULE_LABELS,
)

__all__ = ["CLIENT_SCHEMA", "LINE_SCHEMA", "ORDER_SCHEMA", "RULE_LABELS"]
