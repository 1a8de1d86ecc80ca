"""Detect documents that contain a benchmark item, using only native Spark expressions.

Each document is split into sliding windows, sized to suit the items and fingerprinted with SimHash.
A multi-index over the item fingerprints returns all windows within a Hamming radius, and each match
gives a candidate start position for the item. Candidates are then verified by comparing the
shingles at that position with those of the whole item.

Item and document windows both use a stride of one word. An item's windows are short enough that at
least one fits between the edits of any copy that reaches the threshold, so finding such a copy is
guaranteed regardless of the hash values.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    pmod,
    reverse,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from traywise.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    null_to_empty,
    extract_terms,
    join_texts,
    unpack_results,
    join_results,
)
from traywise.llm.scratch import ScratchDirectory
from traywise.llm.simhash import (
    BLOCKS,
    MAX_WINDOW_WORDS,
    block_flip_masks,
    with_simhash,
    join_within_hamming_radius,
)
from traywise.operators.distribution import with_column_no_pushdown

WINDOW_SIZES = (1, 2, 3, 5, 9, 15, 23, MAX_WINDOW_WORDS)

_FLOAT_TOLERANCE = 1e-9


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    radius: int = 7,
    *,
    max_index_rows: int = 2_000_000,
) -> DataFrame:
    """Add a ``contaminated`` flag, the matched ``item_ids`` and their highest ``similarity``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Texts are tokenized into lower-case
    runs of letters and digits. Similarity is the weighted fraction of an item's shingles found in
    one item-sized span of the document, and an item matches at ``threshold`` or above. Shingles are
    weighted by inverse frequency across items, so boilerplate instructions are weak evidence. An
    item shorter than ``shingle_words`` is treated as a single shingle.

    A span allows for inserted words up to a quarter of the item's length. A copy that retains enough
    shingles is always found, whether it is intact, truncated, or has words substituted, inserted or
    deleted. Every span with a window within Hamming distance ``radius`` of an item window is scored.

    Clean documents get false, an empty list and 0. Items without words never match, duplicate items
    count once, and an item with a null id flags documents but is not listed. See ``documents`` for
    null and duplicate handling. An index larger than about ``max_index_rows`` is broadcast in
    shards, with one corpus scan per shard. Sharding does not affect the result.
    """
    matches = _find_contaminated_matches(
        docs, benchmark, threshold, shingle_words, radius, max_index_rows
    )
    return unpack_results(
        join_results(docs, matches),
        contaminated=col("similarity").isNotNull(),
        item_ids=coalesce("item_ids", array()),
        similarity=coalesce("similarity", lit(0.0)),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    radius: int = 7,
    *,
    max_index_rows: int = 2_000_000,
) -> DataFrame:
    """Return the rows that :func:`find_contamination` does not flag, with their original columns."""
    matches = _find_contaminated_matches(
        docs, benchmark, threshold, shingle_words, radius, max_index_rows
    )
    return unpack_results(join_results(docs, matches).filter("similarity IS NULL"))


def _find_contaminated_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float,
    shingle_words: int,
    radius: int,
    max_index_rows: int,
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    texts = select_keyed_texts(docs)
    with ScratchDirectory(docs.sparkSession, "decontamination") as scratch:
        items = scratch.write(_prepare_benchmark_items(benchmark, shingle_words))
        items = scratch.write(
            _with_window_size(_compute_shingle_weights(items), threshold)
        )
        item_windows = scratch.write(_fingerprint_items(items))
        counts_by_size = dict(item_windows.groupBy("size").count().collect())
        num_index_rows = (
            sum(counts_by_size.values()) * BLOCKS * len(block_flip_masks(radius))
        )
        num_shards = max(ceil(num_index_rows / max_index_rows), 1)
        window_sizes = sorted(counts_by_size) or [MAX_WINDOW_WORDS]
        doc_windows = _fingerprint_documents(texts, window_sizes)
        # Number the window sizes consecutively, since dense join keys make lookups cheaper.
        table_id = sum((col("size") > size).cast("int") for size in window_sizes)

        def probe_shard(shard_id: int) -> DataFrame:
            shard = item_windows.filter(
                pmod(xxhash64("item", "offset"), lit(num_shards)) == shard_id
            )
            neighbours = join_within_hamming_radius(
                doc_windows, shard, table_id, radius
            )
            return scratch.write(
                neighbours.selectExpr(
                    *DOC_KEY, "item", "length", "start - offset AS start"
                )
            )

        hits = scratch.write(
            reduce(DataFrame.union, map(probe_shard, range(num_shards))).distinct()
        )
        spans = collect_set(struct("item", "length", "start")).alias("places")
        candidates = join_texts(texts, hits.groupBy(*DOC_KEY).agg(spans), hits.count())
        scored = _score_candidates(
            candidates, items.select("item", "item_ids", "width", "tiers")
        )
        matches_by_doc = scored.filter(
            col("similarity") >= threshold - _FLOAT_TOLERANCE
        ).groupBy(*DOC_KEY)
        item_ids = sort_array(array_distinct(flatten(collect_set("item_ids"))))
        return scratch.keep(
            matches_by_doc.agg(
                item_ids.alias("item_ids"), F.max("similarity").alias("similarity")
            )
        )


def _prepare_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Tokenize and deduplicate the items, adding their ``length`` and shingle ``width``."""
    unique_items = benchmark.groupBy(
        extract_terms(null_to_empty("text")).alias("words")
    ).agg(collect_set("item_id").alias("item_ids"))
    length = F.size("words")
    return unique_items.filter(length > 0).select(
        "*",
        xxhash64("words").alias("item"),
        length.alias("length"),
        least(length, lit(shingle_words)).alias("width"),
    )


def _with_window_size(items: DataFrame, threshold: float) -> DataFrame:
    """Add the ``size`` of the largest window guaranteed to fit in an unedited run of a matching copy.

    Taking shingles in descending weight order gives the minimum number a copy must retain to reach
    the threshold. Each gap between unedited runs loses at least ``width - 1`` shingles, which bounds
    the number of runs.
    """
    weights = transform(
        "tiers", lambda tier: array_repeat(tier.weight, F.size(tier.shingles))
    )
    weights = reverse(flatten(weights))
    required_weight = aggregate(weights, lit(0.0), lambda acc, x: acc + x) * (
        threshold - _FLOAT_TOLERANCE
    )

    def accumulate(state: Column, weight: Column) -> Column:
        count = state["taken"] + (state["missing"] > 0).cast("int")
        return struct(
            (state["missing"] - weight).alias("missing"), count.alias("taken")
        )

    initial_state = struct(required_weight.alias("missing"), lit(0).alias("taken"))
    min_shingles = greatest(
        aggregate(weights, initial_state, accumulate)["taken"], lit(1)
    )
    num_retained = col("kept")
    overlap = col("width") - 1
    max_gaps = floor(try_divide(col("length") - overlap - num_retained, overlap))
    longest_run = F.ceil(num_retained / least(max_gaps + 1, num_retained)) + overlap
    window_size = greatest(*(when(longest_run >= size, size) for size in WINDOW_SIZES))
    return (
        with_column_no_pushdown(items, "kept", min_shingles)
        .withColumn("size", window_size)
        .drop("kept")
    )


def _hash_words(words: Column | str) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _fingerprint_windows(df: DataFrame) -> DataFrame:
    """Return the ``start`` and SimHash of every sliding window of length ``size`` over ``hashes``."""
    starts = sequence(lit(0), F.size("hashes") - col("size"))
    exploded = df.filter(F.size("hashes") >= col("size")).withColumn(
        "start", explode(starts)
    )
    # Deduplicate the words, so a repeated common word cannot make unrelated windows look similar.
    window = array_distinct(F.slice("hashes", col("start") + 1, col("size")))
    return with_simhash(exploded.withColumn("hashes", window), "hashes")


def _fingerprint_items(items: DataFrame) -> DataFrame:
    hashed = with_column_no_pushdown(items, "hashes", _hash_words("words"))
    windows = _fingerprint_windows(hashed.select("item", "length", "size", "hashes"))
    return windows.withColumnRenamed("start", "offset")


def _fingerprint_documents(texts: DataFrame, window_sizes: list[int]) -> DataFrame:
    hashed = texts.select(*DOC_KEY, _hash_words(extract_terms("text")).alias("hashes"))
    return _fingerprint_windows(hashed.withColumn("size", explode(lit(window_sizes))))


def _build_shingles(words_col: str) -> Column:
    """Build shingles of ``width`` words. An input with fewer words gives one shorter shingle."""
    starts = sequence(lit(1), greatest(F.size(words_col) - col("width") + 1, lit(1)))
    return transform(
        starts, lambda start: concat_ws(" ", F.slice(words_col, start, col("width")))
    )


def _compute_shingle_weights(items: DataFrame) -> DataFrame:
    """Add ``tiers``, each item's distinct shingles grouped by their IDF weight across items."""
    shingles = items.select(
        "item", explode(array_distinct(_build_shingles("words"))).alias("shingle")
    )
    weights = shingles.groupBy("shingle").agg(
        log1p(items.count() / F.count("*")).alias("weight")
    )
    tiers = shingles.join(weights, "shingle").groupBy("item", "weight")
    tiers = tiers.agg(collect_list("shingle").alias("shingles")).groupBy("item")
    tiers = tiers.agg(
        sort_array(collect_list(struct("weight", "shingles"))).alias("tiers")
    )
    return items.join(tiers, "item")


def _score_candidates(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the item's weighted shingle containment in each span, padded to allow for insertions."""

    def extract_excerpt(span: Column) -> Column:
        padding = F.ceil(span["length"] / 4)
        start = greatest(span["start"] - padding, lit(0))
        size = span["start"] + span["length"] + padding - start
        words = F.slice("words", (start + 1).cast("int"), size.cast("int"))
        return struct(span["item"].alias("item"), words.alias("excerpt"))

    def sum_weights(excerpt_shingles: Column | None) -> Column:
        def add_tier_weight(total: Column, tier: Column) -> Column:
            shingles = tier["shingles"]
            shared = (
                shingles
                if excerpt_shingles is None
                else array_intersect(shingles, excerpt_shingles)
            )
            return total + tier["weight"] * F.size(shared)

        return aggregate("tiers", lit(0.0), add_tier_weight)

    tokenized = with_column_no_pushdown(candidates, "words", extract_terms("text"))
    excerpts = tokenized.select(
        *DOC_KEY, inline(array_distinct(transform("places", extract_excerpt)))
    )
    shingled = with_column_no_pushdown(
        excerpts.join(items, "item"), "held", _build_shingles("excerpt")
    )
    return with_column_no_pushdown(
        shingled, "similarity", sum_weights(col("held")) / sum_weights(None)
    )
