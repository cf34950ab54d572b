"""Finding benchmark items inside documents, by MinHash containment search in built-in functions.

An item is contained in a document if a given share of its distinct word shingles occurs there.
Jaccard similarity is useless for this, as a document may be a thousand times longer than the item.
Instead each item keeps a bottom-k MinHash sketch, and a document is a candidate if it has one of
those minima. The items are partitioned by size, and each partition has the k at which its largest
item cannot lose all of its minima and still be contained, so no contained item is missed.

Shingles that several items share are drawn last. Otherwise the template of a suite's questions
would make every document that uses the phrase a candidate for every question.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factlake.errors import InvalidArgumentError
from factlake.llm.columns import (
    evaluate_once,
    row_key,
    unique_column_name,
    extract_terms,
    text_or_empty,
    with_struct_fields,
)
from factlake.operators.joins import lookup_join
from factlake.runtime.scratch import materialize, materialize_with_metrics
from factlake.runtime.sizing import broadcast_if_small

# The upper size bounds of neighbouring partitions differ by this factor.
PARTITION_GROWTH = 1.5

# Shuffling the corpus's shingles costs so much that the index may be broadcast up to this many
# times the usual size, which is enough for about a million short items.
INDEX_ALLOWANCE = 16


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Add to every document the items of ``benchmark`` (``item_id``, ``text``) that it contains.

    ``leaks``         ``item_id`` and exact ``containment`` of each item at ``threshold`` or above
    ``contaminated``  whether there is one

    Words are runs of letters and digits, in any case. An item with fewer words than a shingle is
    contained wherever all its words stand in a row. Null and empty texts match nothing. Repeated
    documents get the same result, and a repeated item is listed once.
    """
    found = unique_column_name(documents, "found")
    leaks = _compute_leaks(documents, benchmark, shingle_words, threshold)
    nothing = F.array().cast(leaks.schema["leaks"].dataType)
    lookup = broadcast_if_small(leaks).select(F.struct("key", "leaks").alias(found))
    joined = documents.join(lookup, row_key() == F.col(found)["key"], "left")
    result = F.struct(
        F.col(found).isNotNull().alias("contaminated"),
        F.coalesce(F.col(found)["leaks"], nothing).alias("leaks"),
    )
    return with_struct_fields(joined, result).drop(found)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """The rows in which ``find_leaks`` finds no item, with exactly their own columns."""
    found = unique_column_name(documents, "found")
    leaks = _compute_leaks(documents, benchmark, shingle_words, threshold)
    keys = broadcast_if_small(leaks).select(F.col("key").alias(found))
    return documents.join(keys, row_key() == F.col(found), "left_anti")


def _compute_leaks(
    documents: DataFrame, benchmark: DataFrame, width: int, threshold: float
) -> DataFrame:
    """``key`` and ``leaks`` of the contaminated documents."""
    if width < 1 or not 0 < threshold <= 1:
        raise InvalidArgumentError(
            "shingles need a word, and the threshold must lie in (0, 1]"
        )
    items, limits = materialize_with_metrics(
        _sketch_benchmark_items(benchmark, width, threshold),
        fewest_shingles=F.min("shingle_count"),
        largest_minimum=F.max(F.array_max("sketch")),
    )
    widths = sorted(
        row.width for row in items.select("width").distinct().collect()
    ) or [width]
    texts = documents.select(row_key().alias("key"), text_or_empty().alias("text"))
    candidates = materialize(
        _generate_candidates(texts, items, widths, threshold, **limits)
    )
    pairs = _verify_candidates(texts, items, candidates, widths).filter(
        F.col("containment") >= threshold
    )

    ids = benchmark.select(
        "item_id", _hash_words(extract_terms(text_or_empty())).alias("item")
    ).distinct()
    leak = F.struct("item_id", "containment")
    listed = pairs.join(ids, "item").groupBy("key")
    return materialize(listed.agg(F.sort_array(F.collect_list(leak)).alias("leaks")))


def _sketch_benchmark_items(
    benchmark: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Each distinct wording once, with its shingles, their ``width`` and its size's sketch."""
    words = F.col("words")
    parts = _shingle_words(width)
    worded = benchmark.select(
        evaluate_once(extract_terms(text_or_empty())).alias("words")
    )
    wordings = worded.filter(F.size(words) > 0).withColumns(
        {"item": _hash_words(words), "width": F.least(F.size(words), F.lit(width))}
    )
    shingles = (
        _explode_shingle_starts(wordings)
        .select("item", F.concat_ws(" ", *parts), F.xxhash64(*parts))
        .toDF("item", "shingle", "hash")
        .distinct()
    )
    shared = (
        shingles.groupBy("hash")
        .agg(F.count("*").alias("sharers"))
        .filter("sharers > 1")
    )
    drawn = (
        lookup_join(shingles, shared, ["hash"], "left")
        .groupBy("item")
        .agg(
            F.sort_array(F.collect_list(F.struct("sharers", "hash", "shingle"))).alias(
                "draws"
            )
        )
    )
    size = F.size("draws")
    partition = F.ceil(F.log(PARTITION_GROWTH, size))
    largest = F.ceil(F.pow(F.lit(PARTITION_GROWTH), partition))
    minima = (largest - F.floor(largest * threshold) + 1).cast("int")
    return drawn.select(
        "item",
        F.col("draws.shingle").alias("shingles"),
        size.alias("shingle_count"),
        F.size(F.split(F.col("draws")[0]["shingle"], " ")).alias("width"),
        F.slice("draws.hash", 1, minima).alias("sketch"),
    )


def _generate_candidates(
    texts: DataFrame,
    items: DataFrame,
    widths: list[int],
    threshold: float,
    fewest_shingles: int | None,
    largest_minimum: int | None,
) -> DataFrame:
    """``key`` and ``item`` where a document is long enough for the item and has a minimum of it."""
    index = materialize(
        items.select("item", "shingle_count", F.explode("sketch").alias("hash"))
    )
    room = F.greatest(F.size("words") - F.col("width") + 1, F.lit(1))
    long_enough = _explode_shingle_widths(texts, widths).filter(
        room / F.lit(fewest_shingles) >= threshold
    )
    probes = (
        _explode_shingle_starts(long_enough)
        .select(
            "key",
            room.alias("room"),
            F.xxhash64(*_shingle_words(max(widths))).alias("hash"),
        )
        .filter(F.col("hash") <= F.lit(largest_minimum))
    )
    hits = probes.join(broadcast_if_small(index, INDEX_ALLOWANCE), "hash")
    fits = F.col("room") / F.col("shingle_count") >= threshold
    return hits.filter(fits).select("key", "item").distinct()


def _verify_candidates(
    texts: DataFrame, items: DataFrame, candidates: DataFrame, widths: list[int]
) -> DataFrame:
    """The ``containment`` of each candidate, counted on the shingles' words and not on hashes.

    A document's shingle meets only that document's candidates, however many items have it.
    """
    suspects = texts.join(
        broadcast_if_small(candidates).select("key"), "key", "left_semi"
    )
    shingle = F.concat_ws(" ", *_shingle_words(max(widths))).alias("shingle")
    shingles = _explode_shingle_starts(
        _explode_shingle_widths(suspects, widths)
    ).select("key", shingle)
    known = materialize(items.select(F.explode("shingles").alias("shingle")).distinct())
    present = shingles.join(
        broadcast_if_small(known), "shingle", "left_semi"
    ).distinct()
    wanted = lookup_join(candidates, items.drop("sketch"), ["item"]).select(
        "key", "item", "shingle_count", F.explode("shingles").alias("shingle")
    )
    shared = wanted.join(present, ["key", "shingle"], "left_semi")
    containment = F.count("*") / F.col("shingle_count")
    return shared.groupBy("key", "item", "shingle_count").agg(
        containment.alias("containment")
    )


def _hash_words(words: Column) -> Column:
    return F.unhex(F.md5(F.concat_ws(" ", words)))


def _explode_shingle_widths(texts: DataFrame, widths: list[int]) -> DataFrame:
    """``key`` and ``words`` of each text, once for every shingle ``width``."""
    worded = texts.select(
        "key", evaluate_once(extract_terms(F.col("text"))).alias("words")
    )
    return worded.withColumn("width", F.explode(F.lit(widths)))


def _explode_shingle_starts(worded: DataFrame) -> DataFrame:
    """Each row once for every ``start`` of a shingle of its ``width`` in its ``words``."""
    last = F.greatest(F.size("words") - F.col("width"), F.lit(0))
    return worded.withColumn("start", F.explode(F.sequence(F.lit(0), last)))


def _shingle_words(widest: int) -> list[Column]:
    """The words from ``start``; null beyond ``width``, which hashing and joining both skip."""
    return [
        F.when(F.col("width") > step, F.get("words", F.col("start") + step))
        for step in range(widest)
    ]
