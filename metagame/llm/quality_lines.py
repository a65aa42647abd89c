"""Quality rules of documents, with lines that a host repeats across its documents taken out.

A line found in many different documents of one host is a notice, a menu
or another template part. Such lines are removed, and a document that has next
to nothing else is rejected. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metagame.session import scratch_folder

SPACES = r"[\x20\x09-\x0D]+"
#: Words of the repeated sequences that `n_repeat_words` looks for.
RUN = 5

#: A run's hash with its lowest bits replaced by its position, so that one sort of plain numbers brings equal runs together.
_PLACED = "sort_array(transform(runs, (h, i) -> (h & ~mask) | i))"
#: Positions of the runs that equal a neighbour in that order.
_REPEATED = """
sort_array(filter(
  transform(placed, (x, i) -> if(
    if(i > 0, runs[int(x & mask)] = runs[int(placed[i - 1] & mask)], false)
    or if(i < size(placed) - 1, runs[int(x & mask)] = runs[int(placed[i + 1] & mask)], false),
    int(x & mask), -1)),
  p -> p >= 0))
"""
#: Words in repeated runs: each run adds those that the one before has not covered.
_COVERED = f"""
aggregate(repeated, named_struct('last', -{RUN}, 'n', 0L),
  (s, p) -> named_struct('last', p, 'n', s.n + least({RUN}, p - s.last)), s -> s.n)
"""


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def line_key(line: Column) -> Column:
    """A hash of a line as compared across documents: case, spacing and digits do not count."""
    return F.xxhash64(F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), SPACES, " "), "[0-9]+", "0")))


def line_sketch(hashes: Column) -> Column:
    """The smallest hash of a line's 5-word runs, which near copies mostly share; a shorter line is one run."""
    run = lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, RUN)))
    return F.when(F.size(hashes) < RUN, F.xxhash64(hashes)).otherwise(F.array_min(F.transform(F.slice(hashes, 1, F.size(hashes) - RUN + 1), run)))


def document_figures(docs: DataFrame, host: str) -> DataFrame:
    """Figures within each document, and its lines as (key, n_words, rest).

    `rest` sketches the document without the lines of that key, so a line has no
    part in telling whether its documents are near copies; null if nothing is left.
    """
    text = F.coalesce("text", F.lit(""))
    runs = ", ".join(f"hashes[i + {k}]" for k in range(1, RUN))
    others = F.array_min(F.filter("sketches", lambda x: x["key"] != F.col("lowest.key")))
    return (
        docs.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), text.alias("text"))
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn("line_hashes", F.transform("lines", lambda x: F.transform(_words(x), lambda w: F.xxhash64(w))))
        .withColumn("hashes", F.flatten("line_hashes"))
        .withColumn("runs", F.expr(f"transform(slice(hashes, 1, greatest(size(hashes) - {RUN - 1}, 0)), (h, i) -> xxhash64(h, {runs}))"))
        .withColumn("mask", F.expr("shiftleft(1L, int(ceil(log2(size(runs) + 2)))) - 1"))
        .withColumn("placed", F.expr(_PLACED))
        .withColumn("repeated", F.expr(_REPEATED))
        .withColumn(
            "sketches",
            F.zip_with("lines", "line_hashes", lambda x, h: F.struct(line_sketch(h).alias("sketch"), line_key(x).alias("key"), F.size(h).alias("n_words"))),
        )
        .withColumn("lowest", F.array_min("sketches"))
        .withColumn("second", others["sketch"])
        .select(
            "doc_id",
            "host",
            F.xxhash64("text").alias("text_key"),
            F.size("hashes").cast("long").alias("n_words"),
            F.length(F.regexp_replace("text", SPACES, "")).cast("long").alias("word_chars"),
            (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.expr(_COVERED).alias("n_repeat_words"),
            F.transform(
                "sketches",
                lambda x: F.struct(x["key"], x["n_words"], F.when(x["key"] == F.col("lowest.key"), F.col("second")).otherwise(F.col("lowest.sketch")).alias("rest")),
            ).alias("lines"),
        )
    )


def quality_rules(
    docs: DataFrame, host: str = "source", max_documents: int = 20, max_share: float = 0.5, min_words: int = 10
) -> DataFrame:
    """Figures, removed lines and verdict for every row of docs(doc_id, text, host).

    `base_failed`: under `min_words` words, or over a fifth of them in 5-word
    runs that the text repeats. A line is removed when it is in more than
    `max_documents` different texts of its host, or in three or more that are over
    `max_share` of them; exact copies count once. It stays if those texts are near copies of
    each other: if what they have beside the line has one sketch, or under a tenth as many as texts. A
    document is kept unless it failed or the other lines have under `min_words` words.

    A null text counts as empty and fails; a null host is a host of its own;
    repeated rows each give a row, though their text counts once; other columns are not read.
    """
    table = scratch_folder(docs.sparkSession, "document-figures")
    document_figures(docs, host).write.parquet(table)
    figures = docs.sparkSession.read.parquet(table)
    lines = figures.select("host", "text_key", "doc_id", F.explode("lines").alias("line")).select("host", "text_key", "doc_id", "line.*")
    texts = figures.select("host", "text_key").distinct().groupBy("host").agg(F.count("*").alias("n_texts"))
    frequent = (
        lines.select("host", "key", "text_key", "rest")
        .distinct()
        .groupBy("host", "key", "rest")
        .agg(F.count("*").alias("n"))
        .groupBy("host", "key")
        .agg(F.sum("n").alias("n"), F.count("*").alias("n_sketches"))
        .where((F.col("n") > 2) & (F.col("n_sketches") > 1) & (10 * F.col("n_sketches") >= F.col("n")))
        .join(texts, "host")
        .where((F.col("n") > max_documents) | (F.col("n") > max_share * F.col("n_texts")))
        .select("host", "key")
    )
    found = (
        lines.select("host", "doc_id", "text_key", "key")
        .distinct()
        .join(frequent, ["host", "key"], "left_semi")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("key").alias("removed_lines"))
        .select(F.struct("doc_id", "text_key").alias("document"), "removed_lines")
    )
    removed = F.coalesce("removed_lines", F.array().cast("array<long>"))
    gone = F.aggregate(
        "lines", F.lit(0), lambda n, x: n + F.when(F.array_contains(F.col("removed_lines"), x["key"]), x["n_words"]).otherwise(0)
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        figures.withColumn("document", F.struct("doc_id", "text_key"))
        .join(found, "document", "left")
        .withColumn("removed_lines", removed)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("n_words") - gone >= min_words))
        .drop("document", "lines", "host")
    )


def apply_quality_rules(docs: DataFrame, **limits) -> DataFrame:
    """The kept rows of docs, all columns, without the removed lines in `text`."""
    verdicts = (
        quality_rules(docs, **limits)
        .where("kept")
        .dropDuplicates(["doc_id", "text_key"])
        .select(F.struct("doc_id", "text_key").alias("_document"), F.col("removed_lines").alias("_removed"))
    )
    lines = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains(F.col("_removed"), line_key(x)))
    return (
        docs.withColumn("_document", F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")))
        .join(verdicts, "_document")
        .withColumn("text", F.when(F.size("_removed") == 0, F.col("text")).otherwise(F.array_join(lines, "\n")))
        .drop("_document", "_removed")
    )
