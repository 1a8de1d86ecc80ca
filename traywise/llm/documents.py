"""Shared helpers for keying documents and joining operator results back to the input rows.

A documents DataFrame has ``doc_id`` and ``text`` columns. Every operator follows these rules:

* A null text is treated as empty, and texts are never truncated.
* Rows with the same id and text are one document, and each row gets that document's result.
* Rows with the same id but different texts are distinct documents, ordered by text checksum.
* Documents with a null id sort last.
* Other columns pass through, except that a result column replaces an input column of the same name.
* An empty input gives an empty result with the usual schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    regexp_extract_all,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# Internal join and sort key for documents. Neither column is ever null.
DOC_KEY = ["doc", "variant"]

# Regex character class body for letters, marks and digits. Listing ASCII first is faster in Java.
TERM_CHARACTERS = r"a-z\p{L}\p{M}\p{N}"

_MIN_SURROGATE_ID = 1 << 62

# A hash table of this many keys with a few numbers each takes about 150 MB.
_MAX_BROADCAST_POSITIONS = 2_000_000


def null_to_empty(text: Column | str) -> Column:
    """Replace a null text with the empty string."""
    return coalesce(text, lit(""))


def extract_terms(text: Column | str) -> Column:
    """Tokenize a text into lower-case runs of letters and digits."""
    return regexp_extract_all(lower(text), lit(f"[{TERM_CHARACTERS}]+"), 0)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and the text of each row."""
    return docs.select(*_key(), null_to_empty("text").alias("text"))


def join_texts(texts: DataFrame, wanted: DataFrame, num_positions: int) -> DataFrame:
    """Join keyed texts with ``wanted``, which lists at most ``num_positions`` positions in them.

    A small ``wanted`` is broadcast to avoid shuffling the corpus. A larger one uses a shuffle join.
    """
    return texts.join(
        broadcast(wanted) if num_positions <= _MAX_BROADCAST_POSITIONS else wanted,
        DOC_KEY,
    )


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Pack each input row into the struct ``row`` and left join ``results`` on the document key."""
    return docs.select(struct("*").alias("row"), *_key()).join(results, DOC_KEY, "left")


def unpack_results(joined: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten the output of :func:`join_results` into the input columns, then ``result_columns``."""
    input_names = joined.schema["row"].dataType.names
    lowercase_names = {name.lower() for name in input_names}
    return joined.select(
        *(
            result_columns.get(name.lower(), col("row").getField(name)).alias(name)
            for name in input_names
        ),
        *(
            value.alias(name)
            for name, value in result_columns.items()
            if name not in lowercase_names
        ),
    )


def _key() -> list[Column]:
    text = null_to_empty("text")
    surrogate_id = shiftrightunsigned(xxhash64(text), 2).bitwiseOR(_MIN_SURROGATE_ID)
    return [
        coalesce(col("doc_id").cast("long"), surrogate_id).alias("doc"),
        shiftright(crc32(text), 1).cast("int").alias("variant"),
    ]
