"""SimHash of word windows and multi-index Hamming search, using only native Spark expressions.

The fingerprint follows Charikar (2002), and the index follows Norouzi, Punjani and Fleet (2012).
"""

from __future__ import annotations

from itertools import combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    lit,
    shiftleft,
)

# One less than a power of two, so the most significant bit of a vote count gives the majority. The
# next such value would make the generated method too large for the JVM to compile.
MAX_WINDOW_WORDS = 31

BLOCKS, BLOCK_BITS = 4, 16


def with_simhash(df: DataFrame, window_col: str) -> DataFrame:
    """Replace ``window_col``, an array of 64-bit word hashes, with its SimHash ``fingerprint``.

    Each fingerprint bit is the majority vote of that bit across the hashes, with ties giving 0.
    All 64 bit positions are counted in parallel by a network of bitwise full adders. Spark
    generates code for these bitwise operations, whereas a higher-order function over the array
    would be interpreted.
    """
    passthrough_cols = [f"`{name}`" for name in df.columns if name != window_col]
    # Pad short windows with alternating all-zero and all-one votes, starting from the last
    # position, which preserves the majority.
    vote_exprs = [
        f"coalesce(get({window_col}, {i}), {-(i % 2)}L) AS vote_{i}"
        for i in range(MAX_WINDOW_WORDS)
    ]
    df = df.selectExpr(*passthrough_cols, *vote_exprs)
    aliases = (f"partial_{i}" for i in count())
    cols_by_bit = [[] for _ in range(MAX_WINDOW_WORDS.bit_length())]
    cols_by_bit[0] = [f"vote_{i}" for i in range(MAX_WINDOW_WORDS)]
    while not cols_by_bit[-1]:
        next_cols_by_bit = [cols[len(cols) // 3 * 3 :] for cols in cols_by_bit]
        select_exprs = [name for cols in next_cols_by_bit for name in cols]
        for bit, cols in enumerate(cols_by_bit):
            for a, b, c in zip(cols[::3], cols[1::3], cols[2::3]):
                sum_col, carry_col = next(aliases), next(aliases)
                select_exprs.append(f"{a} ^ {b} ^ {c} AS {sum_col}")
                select_exprs.append(f"({a} & {b}) | ({c} & ({a} | {b})) AS {carry_col}")
                next_cols_by_bit[bit].append(sum_col)
                next_cols_by_bit[bit + 1].append(carry_col)
        df, cols_by_bit = (
            df.selectExpr(*passthrough_cols, *select_exprs),
            next_cols_by_bit,
        )
    return df.selectExpr(*passthrough_cols, f"{cols_by_bit[-1][0]} AS fingerprint")


def with_block_keys(df: DataFrame, table_id: Column) -> DataFrame:
    """Explode each row into one row per fingerprint block, adding a ``block_key`` column.

    Two keys are equal only if their ``table_id``, block index and block bits all match.
    """
    blocks_df = df.withColumn("block", explode(lit(list(range(BLOCKS)))))
    block_bits = expr(
        f"(fingerprint >> block * {BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1}"
    )
    key_prefix = shiftleft(table_id.cast("long") * BLOCKS + col("block"), BLOCK_BITS)
    return blocks_df.withColumn("block_key", key_prefix.bitwiseOR(block_bits)).drop(
        "block"
    )


def block_flip_masks(radius: int) -> list[int]:
    """Return the XOR masks to index each block under, so no match within ``radius`` is missed.

    If two fingerprints differ in at most ``radius`` bits, then at least one block differs in at
    most ``radius // BLOCKS`` bits.
    """
    return [
        sum(1 << bit for bit in bits)
        for n_flips in range(radius // BLOCKS + 1)
        for bits in combinations(range(BLOCK_BITS), n_flips)
    ]


def join_within_hamming_radius(
    probes_df: DataFrame, indexed_df: DataFrame, table_id: Column, radius: int
) -> DataFrame:
    """Join probes to indexed rows with the same ``table_id`` and Hamming ``distance`` <= ``radius``.

    A pair is returned once per matching block. ``indexed_df`` is broadcast, along with a copy of
    its fingerprints for each block and flip mask, so the caller must limit its size.
    ``probes_df`` is not shuffled.
    """
    flip_masks = explode(lit(block_flip_masks(radius)))
    expanded_df = with_block_keys(indexed_df, table_id).withColumn("flip", flip_masks)
    # Store each key's fingerprints in one array, so a probe needs a single lookup regardless of
    # how many candidates it matches.
    lookup_df = expanded_df.groupBy(expr("block_key ^ flip").alias("block_key")).agg(
        collect_set("fingerprint").alias("indexed")
    )
    candidates_df = with_block_keys(probes_df, table_id).join(
        broadcast(lookup_df), "block_key"
    )
    candidates_df = candidates_df.withColumn("indexed", explode("indexed"))
    distances_df = candidates_df.withColumn(
        "distance", expr("bit_count(fingerprint ^ indexed)")
    )
    matches_df = distances_df.filter(col("distance") <= radius).withColumn(
        "block_table", table_id
    )
    payload_cols = [
        name for name in indexed_df.columns if name not in probes_df.columns
    ]
    payload_df = indexed_df.select(
        table_id.alias("block_table"),
        col("fingerprint").alias("indexed"),
        *payload_cols,
    )
    joined_df = matches_df.join(broadcast(payload_df), ["block_table", "indexed"])
    return joined_df.select(*probes_df.columns, *payload_cols, "distance")
