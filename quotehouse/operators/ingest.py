"""From landed price payloads to parsed daily bars.

All of it is narrow: acceptance, symbol extraction, flattening the series, resolving a date key
written twice in one document and parsing the five fields run inside each row, with built-in
JSON, array and regular-expression functions, so no step here shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotehouse.functions.numeric import parse_price, parse_volume, price_text_ok, volume_text_ok
from quotehouse.functions.payload import (
    BAR_FIELDS,
    BAR_SCHEMA,
    SERIES_KEY,
    SERIES_SCHEMA,
    payload_reason,
    top_level_keys,
)
from quotehouse.sources.landing import current_objects, snapshot_landings, with_symbol

# Reasons a date entry of an accepted payload is rejected, in the order they are tested.
BAD_DATE = "bad_date"
BAR_NOT_OBJECT = "not_object"
MISSING_FIELD = "missing_field"
BAD_NUMBER = "bad_number"

# A JSON string value whose text starts like an object.
OBJECT_TEXT_PATTERN = r':\s*"(\s|\\[nrt])*(\{|\\u007[bB])'
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def current_payloads(landings: DataFrame, snapshot_date: dt.date | str | None = None) -> DataFrame:
    """Current objects (optionally of one snapshot date) with their symbol."""
    if snapshot_date is not None:
        landings = snapshot_landings(landings, snapshot_date)
    return with_symbol(current_objects(landings))


def classify_payloads(objects: DataFrame) -> DataFrame:
    """Add ``accepted``, ``reason`` and ``top_level_keys`` to objects with a ``body``.

    A body is accepted when it is a JSON object holding the daily-series key, even with an empty
    series. One bad body never affects another row.
    """
    return (
        objects.withColumn("reason", payload_reason(F.col("body")))
        .withColumn("accepted", F.col("reason").isNull())
        .withColumn("top_level_keys", top_level_keys(F.col("body")))
    )


def classify_landings(landings: DataFrame) -> DataFrame:
    """Every current object, classified, without its body.

    Bodies are judged where they are read, so only the narrow outcome is shuffled to find each
    key's current landing.
    """
    return current_objects(classify_payloads(with_symbol(landings)).drop("body"))


def accept_price_payloads(landings: DataFrame) -> DataFrame:
    """Every current object, accepted or rejected, with the reason and its top-level keys."""
    classified = classify_landings(landings)
    return classified.select(
        "object_key", "symbol", "snapshot_date", "accepted", "reason", "top_level_keys"
    )


def rejected_payloads(landings: DataFrame) -> DataFrame:
    """The rejected current objects only, for the run log."""
    return accept_price_payloads(landings).where(~F.col("accepted"))


def restrict_to_universe(objects: DataFrame, tracked: DataFrame) -> DataFrame:
    """Objects whose symbol equals a tracked symbol exactly (case-sensitive, untrimmed).

    A semi join: a symbol listed on several watchlists still yields its objects once.
    """
    symbols = tracked.select("symbol").distinct()
    return objects.join(symbols, "symbol", "left_semi")


def _tagged_entries(series: F.Column) -> F.Column:
    """A series map's entries as (date_key, pos, bar_text) structs sorted by key, then position."""
    return F.array_sort(
        F.transform(
            F.map_entries(series),
            lambda e, i: F.struct(
                e["key"].alias("date_key"), i.alias("pos"), e["value"].alias("bar_text")
            ),
        )
    )


def _last_per_key(tagged: F.Column) -> F.Column:
    """Keep, of sorted entries, the last one of each date key (the later entry in the document).

    ``tagged`` must be a column reference: the lambda reads the neighbouring element, and a
    reference keeps that read from re-evaluating the whole array per element.
    """
    return F.filter(
        tagged,
        lambda e, i: F.coalesce(
            F.try_element_at(tagged, i + 2)["date_key"] != e["date_key"], F.lit(True)
        ),
    )


def _text_keys(body: F.Column) -> F.Column:
    """Date keys whose entry is a JSON string that looks like an object; NULL for usual bodies.

    Such a string reads like an object in a map of texts, so bodies that may hold one are parsed with types.
    """
    series = F.try_variant_get(F.try_parse_json(body), f"$['{SERIES_KEY}']", "map<string,variant>")
    texts = F.map_filter(series, lambda _, value: F.schema_of_variant(value) == "STRING")
    return F.when(body.rlike(OBJECT_TEXT_PATTERN), F.map_keys(texts))


def _with_entries(objects: DataFrame, keep: list[str]) -> DataFrame:
    """Add ``_entries``: the distinct date entries of each body's series, one per date key.

    The series is parsed once per body and sorted once; the result is an array column.
    """
    series = objects.select(
        *keep,
        F.from_json(F.col("body"), SERIES_SCHEMA)[SERIES_KEY].alias("_series"),
        _text_keys(F.col("body")).alias("_texts"),
    )
    tagged = series.select(*keep, "_series", "_texts", _tagged_entries(F.col("_series")).alias("_tagged"))
    entries = tagged.select(
        *keep,
        "_texts",
        F.when(F.col("_series").isNotNull(), _last_per_key(F.col("_tagged"))).alias("_entries"),
    )
    without_texts = F.transform(
        "_entries",
        lambda e: e.withField("bar_text", F.when(~F.array_contains("_texts", e["date_key"]), e["bar_text"])),
    )
    return entries.select(
        *keep, F.when(F.col("_texts").isNull(), F.col("_entries")).otherwise(without_texts).alias("_entries")
    )


def _parsed_entries(entries: F.Column) -> F.Column:
    """Distinct date entries parsed into final values, as an array of structs.

    Three chained ``transform`` steps materialise each intermediate (the parsed bar, then its
    pattern tests, then values and reason), so every JSON parse and regular expression runs
    once per bar. The generator that flattens the array hands later filters plain attributes;
    without it, filters pushed through projections would repeat the parsing per reference.
    """
    bars = F.transform(
        entries,
        lambda e: F.struct(
            e["date_key"].alias("date_key"),
            # An object value is re-serialised starting with "{"; strings, numbers, arrays and
            # JSON null are not bars.
            F.when(e["bar_text"].startswith("{"), F.from_json(e["bar_text"], BAR_SCHEMA)).alias("bar"),
        ),
    )
    tested = F.transform(
        bars,
        lambda b: F.struct(
            F.when(
                b["date_key"].rlike(ISO_DATE_PATTERN), F.try_to_date(b["date_key"], "yyyy-MM-dd")
            ).alias("sale_date"),
            b["bar"].isNull().alias("not_object"),
            F.exists(
                F.array(*[b["bar"][f] for f in BAR_FIELDS]), lambda t: t.isNull()
            ).alias("missing"),
            (
                price_text_ok(b["bar"][BAR_FIELDS[0]])
                & price_text_ok(b["bar"][BAR_FIELDS[1]])
                & price_text_ok(b["bar"][BAR_FIELDS[2]])
                & price_text_ok(b["bar"][BAR_FIELDS[3]])
                & volume_text_ok(b["bar"][BAR_FIELDS[4]])
            ).alias("numbers_ok"),
            *[b["bar"][f].alias(f"t{i}") for i, f in enumerate(BAR_FIELDS)],
            b["date_key"].alias("date_key"),
        ),
    )

    def first_field(at_fault):
        return F.coalesce(*[F.when(at_fault(i), F.lit(name)) for i, name in enumerate(BAR_FIELDS)])

    def final(t):
        reason = (
            F.when(t["sale_date"].isNull(), F.lit(BAD_DATE))
            .when(t["not_object"], F.lit(BAR_NOT_OBJECT))
            .when(t["missing"], F.lit(MISSING_FIELD))
            .when(~t["numbers_ok"], F.lit(BAD_NUMBER))
        )
        ok = t["sale_date"].isNotNull() & ~t["not_object"] & ~t["missing"] & t["numbers_ok"]
        return F.struct(
            t["date_key"].alias("date_key"),
            t["sale_date"].alias("sale_date"),
            F.when(ok, parse_price(t["t0"])).alias("open_price"),
            F.when(ok, parse_price(t["t1"])).alias("high_price"),
            F.when(ok, parse_price(t["t2"])).alias("low_price"),
            F.when(ok, parse_price(t["t3"])).alias("close_price"),
            F.when(ok, parse_volume(t["t4"])).alias("volume"),
            reason.alias("reject_reason"),
            F.when(reason == MISSING_FIELD, first_field(lambda i: t[f"t{i}"].isNull()))
            .when(reason == BAD_NUMBER, first_field(lambda i: ~(price_text_ok if i < 4 else volume_text_ok)(t[f"t{i}"])))
            .alias("field"),
        )

    return F.transform(tested, final)


def parse_price_bars(objects: DataFrame, with_field: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flatten accepted objects into one row per distinct date key, parsing the five fields.

    ``objects`` holds current objects with ``object_key``, ``symbol``, ``snapshot_date``,
    ``body``. Malformed entries are kept with a ``reject_reason`` (bad_date, not_object,
    missing_field, bad_number) and all five values NULL; ``with_field`` adds the first ``field``
    that is missing or no number, and ``keep`` names further columns of the objects to keep.
    """
    accepted = objects.where(payload_reason(F.col("body")).isNull())
    keep = ["object_key", "symbol", "snapshot_date", *keep]
    parsed = _with_entries(accepted, keep).select(*keep, F.inline(_parsed_entries(F.col("_entries"))))
    return parsed if with_field else parsed.drop("field")


def malformed_bars(objects: DataFrame) -> DataFrame:
    """Date entries of accepted objects that were rejected while parsing, with the field at fault."""
    rejected = parse_price_bars(objects, with_field=True).where(F.col("reject_reason").isNotNull())
    return rejected.select("snapshot_date", "symbol", "object_key", "date_key", "reject_reason", "field")


def extraction_summary(landings: DataFrame, tracked: DataFrame, snapshot_date: dt.date | str) -> DataFrame:
    """Per distinct tracked symbol: whether its response of a snapshot was accepted, its trading
    days when accepted, and the top-level keys of a rejected JSON object.

    A symbol without an object for the snapshot counts as rejected with no keys.
    """
    classified = classify_payloads(current_payloads(landings, snapshot_date))
    objects = _with_entries(classified, ["object_key", "symbol", "accepted", "top_level_keys"])
    series_size = F.size(F.col("_entries"))
    # Two object keys can name one symbol ("X.json" and "X.json.json"); the smaller key answers.
    per_symbol = (
        objects.groupBy("symbol")
        .agg(
            F.min(
                F.struct(
                    "object_key",
                    "accepted",
                    F.when(F.col("accepted"), F.coalesce(series_size, F.lit(0))).cast("int").alias("trading_days"),
                    F.when(~F.col("accepted"), F.col("top_level_keys")).alias("top_level_keys"),
                )
            ).alias("r")
        )
        .select("symbol", "r.accepted", "r.trading_days", "r.top_level_keys")
    )
    symbols = tracked.select("symbol").distinct()
    return symbols.join(per_symbol, "symbol", "left").select(
        "symbol",
        F.coalesce(F.col("accepted"), F.lit(False)).alias("accepted"),
        "trading_days",
        "top_level_keys",
    )


def missing_snapshot_symbols(classified: DataFrame, tracked: DataFrame) -> DataFrame:
    """Per snapshot day with objects and per distinct tracked symbol: the symbols without an
    accepted object there, ``missing`` when there is no object at all, else ``rejected``.

    Snapshot days are bounded by the calendar, so their distinct list is brought to the driver. Each
    symbol gathers its days in one row, and only the days it lacks become rows.
    """
    days = sorted(r[0] for r in classified.select("snapshot_date").distinct().collect())
    none = F.array().cast("array<date>")
    every = F.array(*[F.lit(d) for d in days]) if days else none
    found = classified.groupBy("symbol").agg(
        F.collect_set("snapshot_date").alias("present"),
        F.collect_set(F.when(F.col("accepted"), F.col("snapshot_date"))).alias("accepted"),
    )
    symbols = tracked.select("symbol").distinct().join(found, "symbol", "left")
    lacking = F.array_except(every, F.coalesce("accepted", none))
    return symbols.select(F.explode(lacking).alias("snapshot_date"), "symbol", F.coalesce("present", none).alias("present")).select(
        "snapshot_date",
        "symbol",
        F.when(F.array_contains("present", F.col("snapshot_date")), "rejected").otherwise("missing").alias("reason"),
    )


def approx_symbols_per_snapshot(classified: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct symbols with an accepted object per snapshot day.

    A mergeable HLL sketch per day (combined map-side); small counts are held exactly by the
    sketch's list mode, larger ones within a few percent.
    """
    return (
        classified.where("accepted")
        .groupBy("snapshot_date")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("symbol", lg_k)).alias("approx_symbols"))
    )
