"""The reasons text of the quality report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyguard.schemas import RULE_LABELS

REASON_SEPARATOR = "; "


def reasons_text(
    flag_columns: dict[str, Column] | None = None, labels: dict[str, str] | None = None
) -> Column:
    """Join the labels of the true flags, sorted by label text, with ``'; '``.

    ``flag_columns`` maps each rule to a boolean column; by default the flag
    of each rule is the column of the same name.  ``labels`` renames rules in
    the text (by default a rule's label is its name); the order follows the
    label text actually written, so renaming can reorder the reasons.
    Sorting the labels once here replaces a per-id set collection: the
    result is the same text and needs no array aggregation.
    """
    flags = {rule: F.col(rule) for rule in RULE_LABELS} if flag_columns is None else flag_columns
    names = {rule: (labels or {}).get(rule, rule) for rule in flags}
    parts = [F.when(flags[rule], F.lit(names[rule])) for rule in sorted(flags, key=names.get)]
    return F.concat_ws(REASON_SEPARATOR, *parts)
