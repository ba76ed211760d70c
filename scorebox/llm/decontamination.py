"""Finding benchmark items inside documents by size-partitioned MinHash containment search. Built-in functions only.

A short item and a long document that holds it have a Jaccard similarity near zero, so signatures of one fixed length
would miss it. Here the items are partitioned by size, and each partition has a bottom-k MinHash sketch of its own
length: longer than the number of shingles that its largest item may lack. A document's sketch is scaled to its size;
it keeps every hash up to the largest in any item's sketch. A document that contains an item must therefore share a
known number of sketch values with it. Such pairs are verified on the shingles themselves, and none is missed.

Words are runs of letters and digits, lower-cased, so punctuation and spacing do not hide an item.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_sort,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from scorebox.llm.tables import join_findings, document_key, write_down

SHINGLE_WORDS = 5
MIN_PERCENT = 80
MAX_BROADCAST_BYTES = 32 << 20
# Sketch values that a candidate must share at least, so that one stock phrase does not make a candidate.
_MIN_SKETCH_MATCHES = 2


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """One row per `doc_id` and `item_id` where the text holds at least `min_percent` of the item's distinct shingles.

    `containment` is that share. An item with fewer than `width` words is one shingle, found only verbatim. Null texts
    and texts without words contain nothing and are found nowhere. Ids may be null; repeated rows count once.
    """
    return _compute_containment(documents, benchmark, width, min_percent).select(
        "document.doc_id", "item_id", "containment"
    )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Add to every row `contaminated`, the `n_items` that `find_contamination` finds, and their `max_containment`."""
    found = _compute_containment(documents, benchmark, width, min_percent).groupBy(
        "document"
    )
    flags = found.agg(
        lit(True).alias("contaminated"),
        count("*").alias("n_items"),
        F.max("containment").alias("max_containment"),
    )
    clean = {"contaminated": False, "n_items": 0, "max_containment": 0.0}
    return join_findings(documents, flags).withColumns(
        {name: coalesce(name, lit(value)) for name, value in clean.items()}
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """The rows, unchanged, in which `find_contamination` finds no item."""
    return join_findings(
        documents,
        _compute_containment(documents, benchmark, width, min_percent).select(
            "document"
        ),
        "left_anti",
    )


def _compute_containment(
    documents: DataFrame, benchmark: DataFrame, width: int, min_percent: int
) -> DataFrame:
    if not 0 < min_percent <= 100:
        raise ValueError("the containment threshold is a percentage above zero")
    items = write_down(_sketch_items(benchmark, width, min_percent))
    shingle_bytes = aggregate(
        "shingles",
        lit(0).cast("long"),
        lambda total, one: total + octet_length(one) + 32,
    )
    widths = (
        items.groupBy("width")
        .agg(F.max(array_max("sketch")), F.sum(shingle_bytes))
        .collect()
    )
    if_small = (
        broadcast
        if sum(size for *_, size in widths) <= MAX_BROADCAST_BYTES
        else lambda rows: rows
    )
    ceilings = {item_width: ceiling for item_width, ceiling, _ in widths} or {
        width: None
    }

    texts = documents.select(document_key().alias("document"), "text")
    candidates = write_down(_find_candidate_pairs(texts, items, ceilings, if_small))
    sought = candidates.join(
        if_small(items.select("item", "width", "shingles")), "item"
    )
    pairs = join_findings(
        documents.select("doc_id", "text"), sought, "inner"
    ).withColumn("document", document_key())
    shared = array_intersect("shingles", _build_shingles(col("words"), col("width")))
    sizes = F.size(shared).cast("long").alias("shared"), F.size("shingles").cast(
        "long"
    ).alias("size")
    counted = write_down(
        pairs.withColumn("words", _extract_words())
        .select("document", "item", *sizes)
        .distinct()
    )
    confirmed = counted.filter(100 * col("shared") >= min_percent * col("size"))
    return confirmed.select(
        "document", "item.item_id", (col("shared") / col("size")).alias("containment")
    )


def _sketch_items(benchmark: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Each item's shingles, its sketch, and the `votes` of the sketch that a containing document is sure to give."""

    def may_lack(size: Column) -> Column:
        return floor(size.cast("long") * (100 - min_percent) / 100).cast("int")

    item = struct("item_id", xxhash64("text").alias("checksum"))
    worded = (
        benchmark.select("item_id", "text")
        .distinct()
        .select(item.alias("item"), _extract_words().alias("words"))
    )
    sized = worded.filter(F.size("words") > 0).withColumn(
        "width", least(F.size("words"), lit(width))
    )
    items = sized.select(
        "item",
        "width",
        array_distinct(_build_shingles(col("words"), col("width"))).alias("shingles"),
    )

    partition_bound = F.pow(2, ceil(log2(F.size("shingles"))))
    hashes = transform(
        "shingles", lambda shingle: _shingle_hash(split(shingle, " "), lit(0), width)
    )
    sketched = items.withColumn(
        "sketch",
        F.slice(array_sort(hashes), 1, may_lack(partition_bound) + _MIN_SKETCH_MATCHES),
    )
    return sketched.withColumn("votes", F.size("sketch") - may_lack(F.size("shingles")))


def _find_candidate_pairs(
    texts: DataFrame,
    items: DataFrame,
    ceilings: dict[int, int | None],
    if_small: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """The pairs of a `document` and an `item` whose sketches share enough values."""

    def sketch(width: int, ceiling: int | None) -> DataFrame:
        starts = when(
            F.size("words") >= width, sequence(lit(0), F.size("words") - width)
        )
        placed = texts.select("document", _extract_words().alias("words")).select(
            "*", explode(starts).alias("start")
        )
        hashed = placed.select(
            "document", _shingle_hash(col("words"), col("start"), width).alias("hash")
        )
        return hashed.filter(col("hash") <= lit(ceiling))

    sketches = reduce(
        DataFrame.unionByName, (sketch(*limit) for limit in ceilings.items())
    )
    postings = items.select("item", "votes", explode("sketch").alias("hash"))
    shared = (
        sketches.join(if_small(postings), "hash")
        .distinct()
        .groupBy("document", "item", "votes")
        .count()
    )
    return shared.filter(col("count") >= col("votes")).select("document", "item")


def _extract_words() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _build_shingles(words: Column, width: Column) -> Column:
    starts = sequence(lit(1), greatest(F.size(words) - width + 1, lit(1)))
    return transform(
        starts, lambda start: array_join(F.slice(words, start, width), " ")
    )


def _shingle_hash(words: Column, start: Column, width: int) -> Column:
    """Words beyond the end are null, which the hash skips."""
    return xxhash64(*(get(words, start + place) for place in range(width)))
