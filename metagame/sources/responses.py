"""Landed HTTP responses: assess each one, and flatten good snapshot documents.

The ingest does not download anything itself; it reads a log of landed
responses (fetch_id, fetched_at, kind, url, status, body). Every response is
assessed on its own, so one bad document never stops the rest.

A snapshot document is one (tier, month) of statistics:
{"info": {...}, "data": {NAME: {"usage": f, "Raw count": n,
"Teammates": {NAME: f}, "Moves": {MOVE: f}, ...}}}. It is one value and the
unit of parallelism: it is parsed once, inside the task that holds it, and
ranked there too, so flattening needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metagame.functions.calendar import snapshot_month_from_url, snapshot_tier_from_url
from metagame.functions.json import dedup_map_entries, is_valid_json, let, object_fields, parse_json

LOADED, SKIPPED, FAILED = "loaded", "skipped", "failed"


def _has_key(m: Column, key: str) -> Column:
    return F.array_contains(F.map_keys(m), F.lit(key))


def _last_value(m: Column, key: str) -> Column:
    """Value of the last occurrence of `key` in a map that may repeat keys; NULL if absent."""
    from_end = F.array_position(F.reverse(F.map_keys(m)), F.lit(key))
    return F.when(
        from_end > 0, F.element_at(F.map_values(m), (F.size(m) - from_end + 1).cast("int"))
    )


def _number(text: Column) -> Column:
    return text.try_cast("double")


def _whole(text: Column) -> Column:
    """A whole number, also one written with a fraction of zeros; NULL for anything else."""
    exact = text.try_cast("decimal(38,10)")
    return F.when(exact == F.floor(exact), exact.try_cast("bigint"))


def _assess_snapshot(top: Column) -> Column:
    """struct(ok, entities) for a snapshot whose top-level object is `top` (NULL if not an object)."""

    def with_top(t: Column) -> Column:
        wrapped = parse_json(F.concat(F.lit("["), t["data"], F.lit("]")), "array<map<string,map<string,string>>>")
        data = F.when(F.size(wrapped) == 1, wrapped.getItem(0))

        def with_data(d: Column) -> Column:
            entities = F.when(d.isNotNull(), dedup_map_entries(d)).when(
                t.isNotNull() & ~_has_key(t, "data"), F.array().cast(_ENTITIES_TYPE)
            )

            def with_entities(es: Column) -> Column:
                def bad(e: Column) -> Column:
                    v = e["value"]
                    return (
                        v.isNull()
                        | (_has_key(v, "usage") & _last_value(v, "usage").isNull())
                        | (_has_key(v, "Teammates") & _last_value(v, "Teammates").isNull())
                    )

                ok = es.isNotNull() & ~F.exists(es, bad)
                return F.struct(F.coalesce(ok, F.lit(False)).alias("ok"), es.alias("entities"))

            return let(entities, with_entities)

        return let(data, with_data)

    return let(top, with_top)


_ENTITIES_TYPE = "array<struct<key:string,value:map<string,string>>>"


def assess_snapshots(fetch_log: DataFrame) -> DataFrame:
    """`assess_responses` of the snapshot responses, dealt out so that no task has a whole file of them.

    Bodies grow to several times their size in a file when they are parsed. Urls
    begin with the month, so each task has few months, whose rows go to folders of their own.
    """
    return assess_responses(fetch_log.where(F.col("kind") == "snapshot").repartitionByRange("url"))


def assess_responses(fetch_log: DataFrame) -> DataFrame:
    """fetch_log plus `outcome` ('loaded', 'skipped', 'failed') and, for snapshots, `_entities`.

    Snapshots: loaded when status is 200 and the body is one JSON object
    whose 'data', if present, is an object of objects without a null 'usage' or
    'Teammates'; 404 is skipped; anything else failed.
    Listings: loaded on 200 with a body. Other kinds: loaded on 200 with
    valid JSON, failed otherwise (404 included). A repeated key keeps its
    last value and does not fail a document.

    `_entities` (loaded snapshots only) is the document's data as
    array<struct<key, value: map<string,string>>> in document order, with
    repeated keys merged. Each body is parsed once per row.
    """
    is_snapshot = F.col("kind") == "snapshot"
    status = F.col("status")
    snap = F.when(is_snapshot & (status == 200), _assess_snapshot(object_fields("body")))
    assessed = fetch_log.withColumn("_snap", snap)
    outcome = (
        F.when(
            is_snapshot,
            F.when((status == 200) & F.col("_snap.ok"), LOADED).when(status == 404, SKIPPED).otherwise(FAILED),
        )
        .when(
            F.col("kind") == "listing",
            F.when((status == 200) & F.col("body").isNotNull(), LOADED).otherwise(FAILED),
        )
        .when((status == 200) & is_valid_json("body"), LOADED)
        .otherwise(FAILED)
    )
    return assessed.select(
        *fetch_log.columns,
        outcome.alias("outcome"),
        F.when(F.col("_snap.ok"), F.col("_snap.entities")).alias("_entities"),
    )


def classify_responses(fetch_log: DataFrame) -> DataFrame:
    """One row per response with its outcome."""
    return assess_responses(fetch_log).select("fetch_id", "kind", "url", "status", "outcome")


def loaded_snapshots(assessed: DataFrame) -> DataFrame:
    """Loaded snapshot responses with tier and month from the url and the parsed entities."""
    return assessed.where((F.col("kind") == "snapshot") & (F.col("outcome") == LOADED)).select(
        F.col("fetched_at").alias("ingested_at"),
        snapshot_tier_from_url("url").alias("tier"),
        snapshot_month_from_url("url").alias("month"),
        F.col("url").alias("source_url"),
        F.col("body").alias("payload"),
        "_entities",
    )


def parse_usage(snapshots: DataFrame) -> DataFrame:
    """One usage row per entity key of each loaded document, ranked inside the document.

    Rank is 1..n by usage descending; equal usage keeps document order. The
    sort happens on the document's own array, in its task, so no shuffle.
    A 'usage' that is missing or no number counts as 0.0, and a 'Raw count' that
    is missing, null or no whole number as 0. `assess_strictly` finds documents
    with such values.
    """
    def entry(e: Column, i: Column) -> Column:
        v = e["value"]
        return F.struct(
            F.coalesce(_number(_last_value(v, "usage")), F.lit(0.0)).alias("usage_pct"),
            (-i).alias("neg_pos"),
            e["key"].alias("pokemon_name"),
            F.coalesce(_whole(_last_value(v, "Raw count")), F.lit(0).cast("bigint")).alias("raw_count"),
        )

    ranked = F.sort_array(F.transform("_entities", entry), asc=False)
    return snapshots.select(
        "ingested_at", "tier", "month", F.posexplode(ranked).alias("pos", "e")
    ).select(
        "ingested_at",
        "tier",
        "month",
        F.col("e.pokemon_name").alias("pokemon_name"),
        F.col("e.usage_pct").alias("usage_pct"),
        (F.col("pos") + 1).cast("bigint").alias("rank"),
        F.col("e.raw_count").alias("raw_count"),
    )


def parse_teammates(snapshots: DataFrame) -> DataFrame:
    """One directed edge per (entity key, 'Teammates' key) of each loaded document.

    Weights are copied as they are (zero and negative kept, numbers given as
    text converted, NULL for anything else); a repeated key keeps its last
    value; an entity naming itself is kept.
    """
    per_entity = snapshots.select(
        "ingested_at", "tier", "month", F.inline("_entities")
    ).select(
        "ingested_at",
        "tier",
        "month",
        F.col("key").alias("pokemon_name"),
        parse_json(_last_value(F.col("value"), "Teammates"), "map<string,string>").alias("_mates"),
    )
    return per_entity.select(
        "ingested_at", "tier", "month", "pokemon_name", F.inline(dedup_map_entries("_mates"))
    ).select(
        "ingested_at",
        "tier",
        "month",
        "pokemon_name",
        F.col("key").alias("teammate_name"),
        _number(F.col("value")).alias("usage_rate"),
    )


def _fits(value: Column, types: str) -> Column:
    """Whether a value was written as one of some JSON types, named as Spark names those of variants."""
    return F.coalesce(F.schema_of_variant(value).rlike(f"^({types})$"), F.lit(False))


_NUMBER = "BIGINT|DOUBLE|DECIMAL.*"


def assess_strictly(fetch_log: DataFrame) -> DataFrame:
    """Snapshot documents of the expected form, loaded only if every value fits its raw column.

    Adds to the responses `outcome` and `_entities`, as `assess_responses` does,
    and what is at fault: `entities`, their number; `bad_entities`, those with a
    value that does not fit; `bad_fields`, the names of such fields. 'usage' must
    be a number, 'Raw count' a whole number in bigint range, and 'Teammates' an
    object of numbers. Missing fields fit; null and text never do. A repeated
    key counts once, with its last value. Responses that are not one JSON object, or
    whose 'data' is not an object of objects, are left out.
    """
    typed = parse_json("body", "struct<data:map<string,struct<usage:variant,`Raw count`:variant,Teammates:map<string,variant>>>>")["data"]

    def faults(written: Column, value: Column) -> Column:
        count = value["Raw count"].cast("string").try_cast("decimal(38,10)")
        counted = F.coalesce(_fits(value["Raw count"], _NUMBER) & (count == F.floor(count)) & count.try_cast("bigint").isNotNull(), F.lit(False))
        weights = F.forall(dedup_map_entries(value["Teammates"]), lambda e: _fits(e["value"], _NUMBER))
        listed = F.coalesce(_last_value(written, "Teammates").startswith("{") & weights, F.lit(False))
        wrong = {"Raw count": ~counted, "Teammates": ~listed, "usage": ~_fits(value["usage"], _NUMBER)}
        named = F.array(*(F.when(_has_key(written, field) & fault, field) for field, fault in wrong.items()))
        return F.filter(named, lambda field: field.isNotNull())

    found = F.zip_with("_entities", dedup_map_entries(typed), lambda e, t: faults(e["value"], t["value"]))
    return (
        fetch_log.where("kind = 'snapshot' and status = 200")
        .withColumn("_entities", _assess_snapshot(object_fields("body"))["entities"])
        .where(F.forall("_entities", lambda e: e["value"].isNotNull()))
        .withColumn("_faults", F.coalesce(found, F.array().cast("array<array<string>>")))
        .select(
            *fetch_log.columns,
            F.when(F.forall("_faults", lambda x: F.size(x) == 0), LOADED).otherwise(FAILED).alias("outcome"),
            "_entities",
            F.size("_entities").cast("bigint").alias("entities"),
            F.size(F.filter("_faults", lambda x: F.size(x) > 0)).cast("bigint").alias("bad_entities"),
            F.array_sort(F.array_distinct(F.flatten("_faults"))).alias("bad_fields"),
        )
    )


def keep_snapshot(snapshots: DataFrame) -> DataFrame:
    """One row per loaded document with the whole body, even when 'data' is empty."""
    return snapshots.select("ingested_at", "tier", "month", "source_url", "payload")


def snapshot_rows(assessed: DataFrame) -> dict[str, DataFrame]:
    """What the loaded documents add to each raw statistics table."""
    docs = loaded_snapshots(assessed)
    return {"raw_usage": parse_usage(docs), "raw_teammates": parse_teammates(docs), "raw_movesets": keep_snapshot(docs)}


def list_page_items(fetch_log: DataFrame) -> DataFrame:
    """Every item of 'results' on loaded catalog list pages, with its zero-based position."""
    pages = fetch_log.where(
        (F.col("kind") == "list_page") & (F.col("status") == 200) & is_valid_json("body")
    )
    parsed = parse_json("body", "struct<results:array<struct<name:string,url:string>>>")
    return pages.select(
        F.col("url").alias("page_url"), F.posexplode(parsed["results"]).alias("position", "item")
    ).select(
        "page_url",
        F.col("position").cast("bigint").alias("position"),
        F.col("item.name").alias("name"),
        F.col("item.url").alias("item_url"),
    )


# Links of exactly this form name a statistics month.
MONTH_LINK = r'href="([0-9]{4}-[0-9]{2})/"'


def discover_months(fetch_log: DataFrame) -> DataFrame:
    """Distinct months linked as href="YYYY-MM/" from loaded listings, newest first."""
    listings = fetch_log.where((F.col("kind") == "listing") & (F.col("status") == 200))
    return (
        listings.select(F.explode(F.regexp_extract_all("body", F.lit(MONTH_LINK), 1)).alias("month"))
        .distinct()
        .orderBy(F.col("month").desc())
    )


# Expected results as DuckDB SQL over fetch_log; compared with the functions above in tests.
DISCOVER_MONTHS_SQL = """
SELECT DISTINCT unnest(regexp_extract_all(body, 'href="([0-9]{4}-[0-9]{2})/"', 1)) AS month
FROM fetch_log WHERE kind = 'listing' AND status = 200
ORDER BY month DESC
"""

LIST_PAGE_ITEMS_SQL = """
SELECT page_url, CAST(pos - 1 AS BIGINT) AS position,
       json_extract_string(item, '$.name') AS name, json_extract_string(item, '$.url') AS item_url
FROM (
  SELECT url AS page_url, unnest(json_extract(body, '$.results[*]')) AS item,
         unnest(range(1, CAST(json_array_length(body, '$.results') AS BIGINT) + 1)) AS pos
  FROM fetch_log
  WHERE kind = 'list_page' AND status = 200 AND json_valid(body)
    AND json_type(body, '$.results') = 'ARRAY' AND json_array_length(body, '$.results') > 0
)
"""

CLASSIFY_RESPONSES_SQL = """
SELECT fetch_id, kind, url, status,
  CASE
    WHEN kind = 'snapshot' THEN
      CASE
        WHEN status = 200 AND coalesce(json_valid(body), false) THEN
          CASE
            WHEN json_type(body) <> 'OBJECT' THEN 'failed'
            WHEN json_type(body, '$.data') IS NULL THEN 'loaded'
            WHEN json_type(body, '$.data') <> 'OBJECT' THEN 'failed'
            WHEN coalesce(list_bool_and(list_transform(json_keys(body, '$.data'), lambda k:
                   json_type(json_extract(json_extract(body, '$.data'), '$."' || k || '"')) = 'OBJECT'
                   AND coalesce(json_type(json_extract(json_extract(body, '$.data'), '$."' || k || '"'), '$.usage'), '') <> 'NULL'
                   AND coalesce(json_type(json_extract(json_extract(body, '$.data'), '$."' || k || '"'), '$.Teammates'), '') <> 'NULL'
                 )), true) THEN 'loaded'
            ELSE 'failed'
          END
        WHEN status = 404 THEN 'skipped'
        ELSE 'failed'
      END
    WHEN kind = 'listing' THEN CASE WHEN status = 200 AND body IS NOT NULL THEN 'loaded' ELSE 'failed' END
    ELSE CASE WHEN status = 200 AND coalesce(json_valid(body), false) THEN 'loaded' ELSE 'failed' END
  END AS outcome
FROM fetch_log
"""

KEEP_SNAPSHOT_SQL = """
WITH assessed AS (""" + CLASSIFY_RESPONSES_SQL + """)
SELECT f.fetched_at AS ingested_at, regexp_extract(f.url, '/chaos/([^/]*)-[^/-]*\\.json$', 1) AS tier,
       regexp_extract(f.url, '/([^/]*)/chaos/[^/]*$', 1) AS month, f.url AS source_url, f.body AS payload
FROM fetch_log f JOIN assessed j ON j.fetch_id = f.fetch_id
WHERE f.kind = 'snapshot' AND j.outcome = 'loaded'
"""

# Entities of loaded documents: a repeated key counts once, at its first
# position, with its last value (json_each keeps every occurrence in order).
_LOADED_ENTITIES = """
WITH assessed AS (""" + CLASSIFY_RESPONSES_SQL + """),
docs AS (
  SELECT f.fetch_id, f.fetched_at AS ingested_at,
         regexp_extract(f.url, '/chaos/([^/]*)-[^/-]*\\.json$', 1) AS tier,
         regexp_extract(f.url, '/([^/]*)/chaos/[^/]*$', 1) AS month, f.body
  FROM fetch_log f JOIN assessed a ON a.fetch_id = f.fetch_id
  WHERE f.kind = 'snapshot' AND a.outcome = 'loaded'
),
entities AS (
  SELECT d.fetch_id, d.ingested_at, d.tier, d.month, e.key AS pokemon_name, min(e.id) AS first_pos,
         arg_max(CAST(e.value AS VARCHAR), e.id) AS value
  FROM docs d, json_each(json_extract(d.body, '$.data')) e
  GROUP BY ALL
)
"""

PARSE_USAGE_SQL = _LOADED_ENTITIES + """
SELECT ingested_at, tier, month, pokemon_name, usage_pct,
       CAST(row_number() OVER (PARTITION BY fetch_id ORDER BY usage_pct DESC, first_pos) AS BIGINT) AS rank, raw_count
FROM (SELECT *, coalesce(CAST(json_extract_string(value, '$.usage') AS DOUBLE), 0.0) AS usage_pct,
             coalesce(CAST(json_extract_string(value, '$."Raw count"') AS BIGINT), 0) AS raw_count
      FROM entities)
"""

PARSE_TEAMMATES_SQL = _LOADED_ENTITIES + """
SELECT ingested_at, tier, month, pokemon_name, m.key AS teammate_name,
       CAST(arg_max(CAST(m.value AS VARCHAR), m.id) AS DOUBLE) AS usage_rate
FROM entities n, json_each(json_extract(n.value, '$.Teammates')) m
GROUP BY ALL
"""
