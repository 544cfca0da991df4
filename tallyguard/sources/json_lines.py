"""Reading delivered JSON Lines with a declared schema, line by line.

Deliveries arrive as a table of physical lines (file_name, line_no, line,
landed_at).  Each line is parsed once by Spark's own JSON reader through
``from_json`` with the declared schema, which gives exactly the typed values
that ``spark.read.schema(...).json(path)`` gives for the same file, while
keeping each record tied to its source line:

* a line holds one JSON object, or an array whose objects each give a record;
* empty or blank lines give nothing;
* a line that is not JSON (or an array holding anything but objects) gives
  one record with every field null;
* field names match exactly; other fields are ignored; a field whose JSON
  value cannot be read as the declared type becomes null and leaves the
  other fields alone.

Where bad fields are reported or repaired, a second parse keeps the fields as
text: one that is there and not JSON null as text, but null in the typed parse,
did not read cleanly.  Everything runs as column expressions inside the
executors' tasks.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyguard.schemas import MONEY_TOTAL_TYPE, ORDER_SCHEMA, ORDER_VALUE_TYPE

STRICT = {"allowSingleQuotes": "false"}


def _all_null(schema: T.StructType) -> Column:
    return F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def _is_one_value(line: Column) -> Column:
    """Whether the line is a single JSON value to its end.

    A parse ends with the first value and says nothing of the text after it.  In
    brackets, such text breaks the array, unless it closes the array itself;
    then an element put behind the line is not counted.
    """
    alone = F.json_array_length(F.concat(F.lit("["), line, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), line, F.lit(",0]")))
    return F.coalesce((alone == 1) & (followed == 2), F.lit(False))


def parse_lines(lines: DataFrame, schema: T.StructType, *, check_fields: bool = False) -> DataFrame:
    """Parse each line; one output row per input line.

    Adds ``blank`` (empty or whitespace only), ``not_json`` and ``records``, the
    array of typed records the line gives.  ``check_fields`` adds ``bad_field``
    (JSON with a declared field that is present, not null, yet unreadable),
    which costs a second parse of the lines in which a field is null.
    """
    line = F.col("line")
    # Each parse is its own column, computed once per line: the optimizer
    # keeps such expensive expressions in place instead of repeating them in
    # every branch that reads them.
    parsed = lines.withColumn("_typed", F.from_json(line, T.ArrayType(schema), STRICT))
    parsed = parsed.withColumn("blank", ~line.rlike(r"[^\x00-\x20]")).withColumn(
        "not_json",
        ~F.col("blank")
        & (F.col("_typed").isNull() | F.exists("_typed", lambda r: r.isNull()) | ~_is_one_value(line)),
    )
    parsed = parsed.withColumn(
        "records",
        F.when(F.col("blank"), F.array().cast(T.ArrayType(schema)))
        .when(F.col("not_json"), F.array(_all_null(schema)))
        .otherwise(F.col("_typed")),
    )
    if check_fields:
        text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])

        def lacking(record: Column) -> Column:
            return reduce(or_, [record[f.name].isNull() for f in schema.fields])

        parsed = parsed.withColumn(
            "_texts", F.when(~F.col("not_json") & F.exists("records", lacking), F.from_json(line, T.ArrayType(text), STRICT))
        )

        def unreadable(pair: Column) -> Column:
            cond = F.lit(False)
            for f in schema.fields:
                cond = cond | (pair["_texts"][f.name].isNotNull() & pair["records"][f.name].isNull())
            return cond

        parsed = parsed.withColumn(
            "bad_field", F.coalesce(F.exists(F.arrays_zip("_texts", "records"), unreadable), F.lit(False))
        )
    # Emit the parsed line as the output of a one-row generator.  Filters on
    # parse results (an explode's implied non-empty check, a reject filter)
    # then stay above it instead of being pushed into the scan, where they
    # would parse every line a second time before the work is spread out.
    return parsed.select(F.inline_outer(F.array(F.struct(*[c for c in parsed.columns if c[0] != "_"]))))


def records(parsed: DataFrame, schema: T.StructType, keep_source: bool = False) -> DataFrame:
    """One row per record the lines give; optionally with file_name and line_no."""
    source = ["file_name", "line_no"] if keep_source else []
    return parsed.select(*source, F.explode("records").alias("_r")).select(
        *source, *[F.col(f"_r.{f.name}").alias(f.name) for f in schema.fields]
    )


def scan(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """The typed records of all lines, as a schema-declared JSON read would give them."""
    return records(parse_lines(lines.select("line"), schema), schema)


def problems(parsed: DataFrame) -> DataFrame:
    """Lines that did not read cleanly: 'not_json' or 'bad_field' (of lines parsed with ``check_fields``)."""
    problem = F.when(F.col("not_json"), F.lit("not_json")).when(
        F.col("bad_field"), F.lit("bad_field")
    )
    return (
        parsed.where(~F.col("blank") & (F.col("not_json") | F.col("bad_field")))
        .select("file_name", "line_no", "line", problem.alias("problem"))
    )


def loadable(parsed: DataFrame, schema: T.StructType) -> DataFrame:
    """Records of the JSON lines, with their source line; non-JSON lines excluded."""
    return records(parsed.where(~F.col("not_json")), schema, keep_source=True)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Lines that are not JSON, with where they came from."""
    return parsed.where(F.col("not_json")).select("file_name", "line_no", "line", "landed_at")


def file_summary(parsed: DataFrame) -> DataFrame:
    """Per delivered file: arrival, line counts and how the lines read (parsed with ``check_fields``)."""
    return parsed.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("blank")).alias("empty_lines"),
        F.sum(F.size("records")).cast("bigint").alias("records"),
        F.count_if(F.col("not_json")).alias("not_json_lines"),
        F.count_if(~F.col("not_json") & F.col("bad_field")).alias("bad_field_lines"),
    )


OUTCOME_RECORDS = "records"
OUTCOME_QUARANTINE = "quarantine"


def outcomes(parsed: DataFrame, schema: T.StructType) -> DataFrame:
    """Both load outcomes of the lines in one pass, tagged by ``kind``.

    A JSON line gives its typed records (kind 'records'); a line that is not
    JSON gives itself (kind 'quarantine').  Columns: kind, file_name,
    line_no, the declared fields (null for quarantined lines), line and
    landed_at (null for records).  Written partitioned by ``kind``, the two
    partitions are the typed table and the quarantine table.
    """
    fields = [f.name for f in schema.fields]

    def as_record(r: Column) -> Column:
        return F.struct(
            F.lit(OUTCOME_RECORDS).alias("kind"),
            *[r[name].alias(name) for name in fields],
            F.lit(None).cast("string").alias("line"),
            F.lit(None).cast("timestamp").alias("landed_at"),
        )

    held = F.struct(
        F.lit(OUTCOME_QUARANTINE).alias("kind"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields],
        F.col("line").alias("line"),
        F.col("landed_at").alias("landed_at"),
    )
    rows = F.when(F.col("not_json"), F.array(held)).otherwise(F.transform("records", as_record))
    return parsed.select("file_name", "line_no", F.explode(rows).alias("_o")).select(
        F.col("_o.kind").alias("kind"),
        "file_name",
        "line_no",
        *[F.col(f"_o.{name}").alias(name) for name in fields],
        F.col("_o.line").alias("line"),
        F.col("_o.landed_at").alias("landed_at"),
    )


def outcome_table(outcome_rows: DataFrame, kind: str, schema: T.StructType) -> DataFrame:
    """The typed table (``records``) or the quarantine (``quarantine``) of stored outcomes."""
    chosen = outcome_rows.where(F.col("kind") == kind)
    if kind == OUTCOME_RECORDS:
        return chosen.select("file_name", "line_no", *[f.name for f in schema.fields])
    return chosen.select("file_name", "line_no", "line", "landed_at")


def repaired_orders(lines: DataFrame) -> DataFrame:
    """The order records of the JSON lines with the senders' usual slips repaired.

    * Field names match in any letter case.  An exactly written name wins, then
      the first one in the line.
    * id and client_id may be integers in quotes.
    * In a quoted value with exactly one comma and no point after it, the comma
      is the decimal mark and points before it are dropped.

    All else reads as in ``scan``.  Returns file_name, line_no, id, client_id,
    value and ``repaired``, whether any of the three differs from the plain
    reading.  Lines that are not JSON are left out, as they are when loading.
    """
    parsed = parse_lines(lines, ORDER_SCHEMA).where(~F.col("not_json") & ~F.col("blank"))
    # An object becomes an array of one, so that all lines give a list of fields per record.
    listed = F.when(F.col("line").rlike(r"^\s*\["), F.col("line")).otherwise(
        F.concat(F.lit("["), "line", F.lit("]"))
    )
    fields = F.from_json(listed, T.ArrayType(T.MapType(T.StringType(), T.StringType())), STRICT)
    rows = parsed.select(
        "file_name", "line_no", F.explode(F.arrays_zip("records", fields.alias("fields"))).alias("r")
    ).select("file_name", "line_no", "r.records.*", F.map_entries("r.fields").alias("fields"))

    def written(name: str, loosely: bool = True) -> Column:
        exact = F.filter("fields", lambda f: f["key"] == name)
        if not loosely:
            return F.size(exact) > 0
        first = F.get(F.filter("fields", lambda f: F.lower(f["key"]) == name), F.lit(0))["value"]
        return F.when(F.size(exact) > 0, F.try_element_at(exact, F.lit(-1))["value"]).otherwise(first)

    def integer(name: str) -> Column:
        return F.when(written(name).rlike(r"^-?[0-9]+\z"), written(name).try_cast("bigint"))

    text = written("value")
    number = F.regexp_replace(text, ",", "")
    value = (
        F.when(text.rlike(r"^[^,]*,[^,.]*\z"), _money(F.translate(text, ",.", ".")))
        .when(written("value", loosely=False), F.col("value"))
        .otherwise(_money(number))
    )
    repaired = rows.select(
        "file_name",
        "line_no",
        F.struct("id", "client_id", "value").alias("plain"),
        F.struct(
            integer("id").alias("id"), integer("client_id").alias("client_id"), value.alias("value")
        ).alias("better"),
    )
    return repaired.select(
        "file_name", "line_no", "better.*", (~F.col("plain").eqNullSafe(F.col("better"))).alias("repaired")
    )


def _money(text: Column) -> Column:
    """A number written as text, as order value; null if it is none or too large."""
    number = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
    return F.when(text.rlike(number), F.round(text.try_cast("decimal(38,18)"), 2).try_cast(ORDER_VALUE_TYPE))


def daily_totals(sourced: DataFrame, accepted: DataFrame) -> DataFrame:
    """Accepted orders and their money per client id and business day.

    ``sourced`` holds the records with their file_name and ``accepted`` the
    accepted orders, each of which has exactly one record.
    """
    days = sourced.where("id IS NOT NULL").select("id", business_day().alias("business_day"))
    return (
        accepted.join(days, "id")
        .groupBy("client_id", "business_day")
        .agg(F.count("*").alias("order_count"), F.sum("value").cast(MONEY_TOTAL_TYPE).alias("total_value"))
    )


def delivery_timeliness(lines: DataFrame) -> DataFrame:
    """Per delivered file: its business day, arrival, lateness and whether it is a re-send.

    The business day is the first ``YYYY-MM-DD`` in the file's path; a file
    whose name carries ``-resent`` is a second delivery of the same content.
    ``days_late`` counts calendar days from the business day to the arrival
    date in UTC (null when the path holds no date).
    """
    day = business_day()
    # Arrival dates are taken in UTC, whatever the session time zone.
    session_zone = lines.sparkSession.conf.get("spark.sql.session.timeZone")
    arrival_day = F.to_date(F.to_utc_timestamp("landed_at", session_zone))
    per_file = lines.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("lines")
    )
    return per_file.select(
        "file_name",
        day.alias("business_day"),
        "landed_at",
        F.datediff(arrival_day, day).alias("days_late"),
        F.col("file_name").contains("-resent").alias("resent"),
        "lines",
    )


def business_day(col: str = "file_name") -> Column:
    """The day that a file's path names."""
    # A path without a valid date gives a null day rather than a failed job.
    text = F.regexp_extract(col, r"(\d{4}-\d{2}-\d{2})", 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")


def daily_quality(lines: DataFrame, sourced: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per business day: files, lines, records, accepted and rejected records, accepted money.

    ``sourced`` holds the records with their file_name; ``accepted`` the
    accepted orders (unique ids).  Records meet the accepted ids in one left
    join on (id, id is null); records without an id carry a spread key and a
    flag no accepted id has, so they never match and do not gather in one
    partition.
    """
    per_day_lines = lines.groupBy(business_day().alias("business_day")).agg(
        F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("lines")
    )
    ok = accepted.select(
        F.col("id").alias("_key"), F.lit(False).alias("_no_id"), F.lit(True).alias("_accepted")
    )
    spread = F.pmod(F.xxhash64("file_name", "line_no"), F.lit(1024))
    tagged = (
        sourced.withColumn("_key", F.coalesce(F.col("id"), spread))
        .withColumn("_no_id", F.col("id").isNull())
        .join(ok, ["_key", "_no_id"], "left")
    )
    per_day_records = tagged.groupBy(business_day().alias("business_day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_accepted")).alias("accepted_records"),
        F.sum(F.when(F.col("_accepted"), F.col("value"))).alias("accepted_value"),
    )
    # A path without a date has a null business day; match it null-safely.
    day_records = per_day_records.withColumnRenamed("business_day", "_day")
    joined = per_day_lines.join(
        day_records, per_day_lines["business_day"].eqNullSafe(day_records["_day"]), "left"
    )
    return joined.select(
        "business_day",
        "files",
        "lines",
        F.coalesce("records", F.lit(0).cast("bigint")).alias("records"),
        F.coalesce("accepted_records", F.lit(0).cast("bigint")).alias("accepted_records"),
        (F.coalesce("records", F.lit(0).cast("bigint"))
         - F.coalesce("accepted_records", F.lit(0).cast("bigint"))).alias("rejected_records"),
        F.coalesce("accepted_value", F.lit(0).cast("decimal(20,2)")).alias("accepted_value"),
    )


def accepted_money_by_arrival(lines: DataFrame, sourced: DataFrame, accepted: DataFrame) -> DataFrame:
    """Accepted records and money per (business day, arrival day in UTC).

    ``sourced`` holds the records with their file_name and ``accepted`` the
    accepted orders (one record per accepted id, so each counts once).  The
    inner join on the order id drops records without an id before any
    shuffle; the per-file arrival table has one row per file.
    """
    session_zone = lines.sparkSession.conf.get("spark.sql.session.timeZone")
    files = lines.groupBy("file_name").agg(F.max("landed_at").alias("_landed")).select(
        "file_name",
        business_day().alias("business_day"),
        F.to_date(F.to_utc_timestamp("_landed", session_zone)).alias("arrival_day"),
    )
    money = accepted.select("id", F.col("value").alias("_value"))
    return (
        sourced.select("id", "file_name")
        .join(money, "id", "inner")
        .join(files, "file_name", "inner")
        .groupBy("business_day", "arrival_day")
        .agg(
            F.count(F.lit(1)).alias("accepted_records"),
            F.sum("_value").alias("accepted_value"),
        )
    )
