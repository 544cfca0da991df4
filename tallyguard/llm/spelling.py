"""Group words with the more common words that they misspell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.workspace import new_run_dir

#: Letters are A-Z, a-z and U+00C0 to U+00FF.
LETTERS = "".join(map(chr, [*range(65, 91), *range(97, 123), *range(0xC0, 0x100)]))
#: The reduced alphabet: a letter becomes the remainder of its code point.
SYMBOLS = "012345"


def group_variants(docs: DataFrame, *, least_length: int, least_count: int, times_as_common: float) -> DataFrame:
    """The words of all texts, each with its form, the common word that it misspells.

    Words are maximal runs of letters with A-Z in lower case; those of at least
    ``least_length`` letters and ``least_count`` occurrences take part.  Two
    words are near if one letter inserted, deleted or replaced turns one into
    the other.  A word's form is its most frequent near word (of equals the
    first in code-point order), if that occurs at least ``times_as_common``
    times as often (more than once), else null.

    Returns word, form, root (where following forms ends; the word itself if it
    has none), n (occurrences), n_near (near words) and form_n (occurrences of
    the form, or null).  Null and empty texts have no words, repeated rows
    count again, other columns are ignored, and empty tables give no rows.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "spelling")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counted = count_words(docs).where((F.length("word") >= least_length) & (F.col("n") >= least_count))
    words = stored(counted.withColumn("reduced", F.xxhash64(reduce_word(F.col("word")))), "words")
    near = near_words(words)
    least_n = F.col("n") * times_as_common
    forms = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("below"), "near")).alias("best")
    )
    grouped = stored(
        words.join(forms, "word", "left").select(
            "word",
            F.when(-F.col("best.below") >= least_n, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(-F.col("best.below") >= least_n, -F.col("best.below")).alias("form_n"),
        ),
        "forms",
    )
    # Each turn doubles how far a word looks ahead, until all stand at a word without a form.
    steps, turn = grouped.where("form IS NOT NULL").select("word", F.col("form").alias("root")), 0
    while True:
        steps, turn = stored(steps, f"steps-{turn}"), turn + 1
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(further, "root", "left_semi").isEmpty():
            break
        steps = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return grouped.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in the column text: (word, n)."""
    capitals = LETTERS[:26]
    runs = F.regexp_extract_all("text", F.lit("[A-Za-zÀ-ÿ]+"), F.lit(0))
    return (
        docs.select(F.explode(runs).alias("run"))
        .groupBy("run")
        .count()
        .groupBy(F.translate("run", capitals, capitals.lower()).alias("word"))
        .agg(F.sum("count").alias("n"))
    )


def reduce_word(word: Column) -> Column:
    """Write a word in the reduced alphabet."""
    return F.translate(word, LETTERS, "".join(SYMBOLS[ord(letter) % len(SYMBOLS)] for letter in LETTERS))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words: (word, n, near, near_n), in both directions.

    ``words`` has word, n and reduced, the hash of its reduced form.  Near words
    have reduced forms that are equal or near, so the full neighbourhood of each
    reduced form, a few dozen strings, finds all candidates by an equi-join with
    the reduced vocabulary.  The words themselves then decide.
    """
    shapes = words.groupBy("reduced").agg(F.min(reduce_word(F.col("word"))).alias("shape"))
    around = shapes.select("reduced", F.explode(one_edit_away(F.col("shape"))).alias("shape"))
    reached = around.select("reduced", F.xxhash64("shape").alias("other")).join(
        shapes.select(F.col("reduced").alias("other")), "other"
    )
    others = words.select(
        F.col("reduced").alias("other"), F.col("word").alias("near"), F.col("n").alias("near_n")
    )
    return (
        words.join(reached, "reduced")
        .join(others, "other")
        .where(F.levenshtein("word", "near", 1) == 1)
        .select("word", "n", "near", "near_n")
    )


def one_edit_away(shape: Column) -> Column:
    """A reduced word and all that one inserted, deleted or replaced symbol makes of it."""
    symbols = F.array(*map(F.lit, SYMBOLS))

    def edited(at: Column) -> Column:
        before, here, after = F.substring(shape, F.lit(1), at), F.substring(shape, at + 1, F.lit(1)), F.substring(
            shape, at + 2, F.length(shape)
        )
        return F.concat(
            F.array(F.concat(before, after)),
            F.transform(symbols, lambda s: F.concat(before, s, after)),
            F.transform(symbols, lambda s: F.concat(before, s, here, after)),
        )

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), F.length(shape)), edited)))
