"""Quality rules whose thresholds follow the corpus.

Base rules reject texts of a few words and texts that mostly repeat themselves.
Beyond them, a text is judged against its own kind: quantile sketches of each
measure are gathered per language and source, and a document goes if it lies
far above what is usual there. The sketches merge, so the language as a whole
is known without another pass; it counts like a few more documents of the
source, which matter less the more documents the source has.

Everything here is column expressions and aggregates of Spark itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from crease.llm.storage import stored

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WORDS = 5

# The language's limit counts like that of so many documents of the group.
LANGUAGE_DOCUMENTS = 10
# Each measure with the least distance from the median that counts as far.
SHARES = {"symbol_share": 0.05, "dup_line_share": 0.4}
# Distance allowed above the median, in spreads between the median and the lower tail.
SPREADS = 6.0
LOWER_TAIL = 0.05

BLANK = r"[\x20\x09-\x0D]+"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(df: DataFrame, n: int) -> DataFrame:
    """Add n_repeat_words: words in windows of ``n`` words that occur twice or more in the row's text.

    Each step is a column of its own, so that an array is built once and then
    looked up. Window hashes are sorted with their places; equal neighbours are
    the repeats, and each place adds the words up to the next one, ``n`` at most.
    """
    places = F.sequence(F.lit(1), F.col("_n") - (n - 1))
    df = df.withColumn("_w", F.when(F.col("_n") >= n, F.transform(places, lambda i: F.xxhash64(F.slice("_words", i, n)))))
    df = df.withColumn("_w", F.when(F.size(F.array_distinct("_w")) < F.size("_w"),
                                    F.array_sort(F.transform("_w", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, other: F.coalesce(x["h"] == F.get("_w", other)["h"], F.lit(False))
    df = df.withColumn("_w", F.array_sort(F.transform(
        F.filter("_w", lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])))
    covered = F.transform("_w", lambda at, k: F.least(F.lit(n), F.coalesce(F.get("_w", k + 1) - at, F.lit(n))))
    return df.withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures of each text; columns of those names are replaced."""
    text = F.coalesce("text", F.lit(""))
    given = [c for c in docs.columns if c not in [*MEASURES, *SHARES]]
    row = docs.select(F.struct(*given).alias("row"), text.alias("_text"))
    row = row.withColumn("_words", F.filter(F.split("_text", BLANK), lambda x: x != "")).withColumn("_n", F.size("_words"))
    row = _repeated_words(row, REPEAT_WORDS)
    row = row.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    left = lambda signs: F.length(F.translate("_text", signs, ""))
    dups = F.size("_lines") - F.size(F.array_distinct("_lines"))
    return row.select(
        "row.*", F.col("_n").cast("long").alias("n_words"), left(" \t\n\x0b\f\r").cast("long").alias("word_chars"),
        (F.length("_text") - left("#*$%&|<>")).cast("long").alias("n_symbols"), dups.cast("long").alias("n_dup_lines"),
        "n_repeat_words", (dups / F.greatest(F.size("_lines"), F.lit(1))).alias("dup_line_share"),
    ).withColumn("symbol_share", F.col("n_symbols") / F.greatest("word_chars", F.lit(1)))


def _limit(sketch: Column, least: float) -> Column:
    """Median plus some spreads of the lower half, which junk in the upper half does not move."""
    middle = F.kll_sketch_get_quantile_double(sketch, F.lit(0.5))
    low = F.kll_sketch_get_quantile_double(sketch, F.lit(LOWER_TAIL))
    return middle + F.greatest(SPREADS * (middle - low), F.lit(least))


def thresholds(measures: DataFrame) -> DataFrame:
    """lang, source and the highest value of each share that is still usual there."""
    groups = stored(measures.where(~base_failed()).groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(F.col(c).cast("double")).alias(c) for c in SHARES]), "sketches")
    by_lang = groups.groupBy(F.col("lang").alias("of")).agg(*[F.kll_merge_agg_double(c).alias(f"all_{c}") for c in SHARES])
    both = groups.join(by_lang, F.col("lang").eqNullSafe(F.col("of")))
    part = LANGUAGE_DOCUMENTS / (F.col("n") + LANGUAGE_DOCUMENTS)
    limits = {c: (_limit(F.col(c), least), _limit(F.col(f"all_{c}"), least)) for c, least in SHARES.items()}
    # In this form equal limits stay exactly as they are.
    return stored(both.select("lang", "source", *[
        (own + (whole - own) * part).alias(f"max_{c}") for c, (own, whole) in limits.items()]), "thresholds")


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def judged(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures, base_failed and kept.

    ``docs`` needs text, lang and source; what else it holds is passed on. A
    null text has no words and fails the base rules. A null language or source
    is a group of its own. Repeated rows count each. The measures are written
    once to the shared folder with the columns given.
    """
    measures = stored(measured(docs.drop("base_failed", "kept")), "measures")
    limits = thresholds(measures).select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                                         *[f"max_{c}" for c in SHARES])
    joined = measures.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    usual = F.lit(True)
    for c in SHARES:
        usual = usual & (F.col(c) <= F.col(f"max_{c}"))
    return joined.select(*measures.columns, base_failed().alias("base_failed"),
                         (~base_failed() & F.coalesce(usual, F.lit(False))).alias("kept"))


def quality_report(docs: DataFrame) -> DataFrame:
    """doc_id, the measures and the verdict of each document."""
    judged_rows = judged(docs.select("doc_id", "text", "lang", "source"))
    return judged_rows.select("doc_id", *MEASURES, "base_failed", "kept")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns."""
    return judged(docs).where("kept").select(*docs.columns)
