"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from traywise.runtime import create_local_dataframe

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc",
    "variant",
    "row",
    "node",
    "lines",
    "words",
    "size",
    "label",
    "odd.name",
)


def words(count: int, seed: int, vocabulary: int = 100_000) -> list[str]:
    """Generate random words. Different seeds rarely overlap unless the vocabulary is small."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_text(count: int, seed: int, vocabulary: int = 100_000) -> str:
    return " ".join(words(count, seed, vocabulary))


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the words at the given positions with new tokens prefixed by ``mark``."""
    return " ".join(
        f"{mark}{n}" if n in positions else word
        for n, word in enumerate(text.split(" "))
    )


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, blank and non-ASCII text, duplicate rows and ids, and null ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t\n"),
        (9004, generate_text(30, 9004)),
        (9004, generate_text(30, 9004)),
        (9005, generate_text(30, 9005)),
        (9005, generate_text(30, 9006)),
        (None, generate_text(30, 9007)),
        (-9008, "naïve 😀 文字 a b İstanbul " + "z" * 50),
    ]


def make_documents_df(spark, rows):
    """Build a multi-partition DataFrame from (id, text) pairs, adding ``CONFLICTING_COLUMNS``."""
    extra_schema = "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
    input_rows = [(*row, *CONFLICTING_COLUMNS[:-1], None) for row in rows]
    return create_local_dataframe(
        spark, input_rows, f"doc_id long, text string{extra_schema}"
    ).repartition(3)


def sorted_distinct_documents(rows) -> list[tuple]:
    """Return the distinct documents sorted by id (nulls last), then by text checksum."""

    def sort_key(row):
        return row[0] is None, row[0] or 0, zlib.crc32((row[1] or "").encode())

    return sorted(set(rows), key=sort_key)


def count_result_rows(result_df, *columns) -> Counter:
    """Count rows by the given columns, after asserting that the extra columns are unchanged."""
    rows = result_df.collect()
    assert all(
        tuple(row[name] for name in CONFLICTING_COLUMNS)
        == (*CONFLICTING_COLUMNS[:-1], None)
        for row in rows
    )
    return Counter(tuple(row[name] for name in columns) for row in rows)
