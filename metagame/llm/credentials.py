"""Credentials in texts: certain ones by form, and weak ones by the parts of a login that stand together.

A password of a few letters, a user name or a server's address means little on
its own. Together, within a few lines, they are a login. So weak candidates are
joined with the other parts around them, and reported only where those exist.
Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metagame.session import scratch_folder

_SET_TO = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGN = rf"(?i:password|passwd|secret|token|api_?key){_SET_TO}([A-Za-z0-9+/_.=-]+)"
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: A named user, account or key.
NAMED = rf"(?<![A-Za-z])(?i:user(?:_?name)?|login|account|client_?id|access_?key(?:_?id)?){_SET_TO}[A-Za-z0-9+/_.@=-]+"
#: A server's address.
ADDRESS = rf"(?i:https?|ftp|sftp|ssh|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s\x22'<>]+|(?<![A-Za-z])(?i:host(?:name)?|endpoint|server){_SET_TO}[A-Za-z0-9.:-]+"
#: An unnamed run of letters and digits; a key if it mixes digits and letters of both cases.
RUN = r"[A-Za-z0-9+/_=-]{20,}"
LONGEST_KEY = 200

#: What a span's kind stands for in a login.
PARTS = {"access": "identifier", "identifier": "identifier", "assign": "secret", "hex": "secret", "secret": "secret", "endpoint": "endpoint"}
#: The parts that must stand near a weak candidate.
NEEDED = {"identifier": ("secret",), "secret": ("identifier",), "endpoint": ("identifier", "secret")}
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")

_SPANS = "array<struct<start:int,kind:int,end:int>>"


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right, with `start` and `end` in characters."""
    between = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["before"])
        end = start + F.length(x["found"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), x["found"].alias("found")))).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,found:string>>").alias("spans"))
    return F.when(text.rlike(pattern), F.filter(F.aggregate(between, nothing, step, lambda s: s["spans"]), lambda x: x["found"].isNotNull()))


def _spans(found: Column, kind: Column | str) -> Column:
    """Matches as (start, kind, end), so that they sort in the order in which they are listed."""
    number = F.lit(KINDS.index(kind)) if isinstance(kind, str) else None
    spans = F.transform(found, lambda x: F.struct(x["start"], (number if number is not None else _weak_kind(x["found"])).cast("int").alias("kind"), x["end"]))
    return F.coalesce(spans, F.array().cast(_SPANS))


def _weak_kind(found: Column) -> Column:
    """The kind of a match of any pattern; null for those that are certain, or no part of a login."""
    mixed = (F.length(found) <= LONGEST_KEY) & found.rlike("[0-9]") & found.rlike("[a-z]") & found.rlike("[A-Z]")
    return (
        F.when(found.rlike(f"^(?:{ASSIGN})$"), F.when(_value_length(found) < 12, KINDS.index("secret")))
        .when(found.rlike(f"^(?:{NAMED})$"), KINDS.index("identifier"))
        .when(found.rlike(f"^(?:{ADDRESS})$"), KINDS.index("endpoint"))
        .when(mixed, KINDS.index("secret"))
    )


def _value_length(found: Column) -> Column:
    return F.length(F.regexp_extract(found, ASSIGN, 1))


def candidates(docs: DataFrame) -> DataFrame:
    """For each row of docs(doc_id, text): its `certain` and `weak` spans."""
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(matches(text, ASSIGN), lambda x: _value_length(x["found"]) >= 12)
    certain = F.concat(_spans(assigned, "assign"), _spans(matches(text, ACCESS), "access"), _spans(matches(text, HEX), "hex"))
    # one pattern for all, so that what one of them has taken is not read again as another
    weak = _spans(matches(text, "|".join((ASSIGN, NAMED, ADDRESS, ACCESS, RUN))), F.lit(None))
    return docs.select(
        "doc_id",
        F.xxhash64(text).alias("text_key"),
        F.array_sort(certain).alias("certain"),
        F.filter(weak, lambda x: x["kind"].isNotNull()).alias("weak"),
    )


def find_credentials(docs: DataFrame, reach: int = 300) -> DataFrame:
    """For each row of docs(doc_id, text): `certain` spans, and weak ones that are `linked` to their other parts.

    A span is (start, kind, end): positions in characters, the end exclusive,
    and an index into KINDS. A weak identifier needs a secret, a weak secret an
    identifier, and an address both: certain or weak parts that start at most
    `reach` characters before the candidate or after its end.

    Parts are summed up by stretches of `reach` characters before the join, so a
    candidate meets a few rows however many parts surround it. A null text
    counts as empty. Repeated rows each give a row; other columns are not read.
    """
    spark = docs.sparkSession
    table = scratch_folder(spark, "credential-parts")
    candidates(docs).write.parquet(table)
    found = spark.read.parquet(table)
    document = F.struct("doc_id", "text_key").alias("document")
    part_of = F.element_at(F.array(*(F.lit(PARTS[k]) for k in KINDS)), F.col("kind") + 1)
    suspects = found.where("size(weak) > 0")
    parts = (
        suspects.select(document, F.inline(F.concat("certain", "weak")))
        .groupBy("document", F.expr(f"start div {reach}").alias("stretch"), part_of.alias("part"))
        .agg(F.min("start").alias("first"), F.max("start").alias("last"))
    )
    low, high = F.col("start") - reach, F.col("end") + reach
    stretches = F.sequence(F.expr(f"greatest(start - {reach}, 0) div {reach}"), F.expr(f"(end + {reach}) div {reach}"))
    needs = F.element_at(F.array(*(F.array(*map(F.lit, NEEDED.get(k, ()))).cast("array<string>") for k in KINDS)), F.col("kind") + 1)
    linked = (
        suspects.select(document, F.inline("weak"))
        .distinct()
        .select("*", low.alias("low"), high.alias("high"), F.explode(stretches).alias("stretch"))
        .join(parts, ["document", "stretch"])
        .where("last >= low and first <= high")
        .groupBy("document", "start", "kind", "end")
        .agg(F.collect_set("part").alias("near"))
        .where(F.size(F.array_except(needs, "near")) == 0)
        .groupBy("document")
        .agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("linked"))
    )
    return (
        found.withColumn("document", document)
        .join(linked, "document", "left")
        .select("doc_id", "certain", F.coalesce("linked", F.array().cast(_SPANS)).alias("linked"))
    )


def listed(spans: Column) -> Column:
    """Spans as text, such as `assign:10:52,hex:20:52`."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])), ",")
