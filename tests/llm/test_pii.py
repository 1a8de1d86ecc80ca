"""Test redaction of PII and quasi-identifiers. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    count_result_rows,
)
from traywise.llm.pii import sanitise


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    weighted_digits = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        12 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(n, 10)) for n in weighted_digits) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_identifier_spans_match_reference_regexes(spark):
    fragments = [*"@@..+-_ (\n😀éa", "a@b.c", "1.2.3.4", "0255", "256", "9" * 22]
    fragments += ["4111 1111-1111 1111", "+1 (555) 010-0199", "+378282246310005"]
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 14)))) for n in range(600)
    ]
    rows += make_edge_case_rows()
    result_df = sanitise(make_documents_df(spark, rows), max_disclosure=2.0)
    assert count_result_rows(result_df, "doc_id") == Counter(row[:1] for row in rows)
    spans = Counter(
        (row.doc_id, tuple(span[:3] for span in row.spans))
        for row in result_df.collect()
    )
    assert spans == Counter(
        (doc_id, tuple(find_reference_spans(text))) for doc_id, text in rows
    )


def test_quasi_identifiers_are_generalised_or_redacted(spark):
    pii_texts = [
        f"ask the Hollingworth at ann@example.org of Zyxby, day{n}" for n in range(3)
    ]
    pii_texts[0] += f" {generate_text(30, 1)} ZYXBY"
    background_texts = [
        f"ask the holiday office at the end of day{n % 3} {generate_text(5, n)}"
        for n in range(40)
    ]
    duplicate_texts = ["Quillfeather is bob@example.org"] * 5
    unchanged_texts = ["a" * 200_000 + " @ " + "1 " * 100_000, None, ""]
    overlapping_spans_text = (
        "😀 call +378282246310005, or jo  MARCH at 10.0.0.1. Jo Marchant"
    )
    rows = list(
        enumerate(
            [
                *pii_texts,
                *background_texts,
                *duplicate_texts,
                *unchanged_texts,
                overlapping_spans_text,
            ]
        )
    )

    result_rows = sorted(
        sanitise(make_documents_df(spark, rows), names=["Jo  March"]).collect()
    )
    sanitised_texts = [row.text for row in result_rows]
    assert (
        sanitised_texts[0]
        == f"ask the hol* at [EMAIL] of [REDACTED], day0 {generate_text(30, 1)} [REDACTED]"
    )
    assert [tuple(span) for span in result_rows[1].spans] == [
        ("term", 8, 20, "hol*"),
        ("email", 24, 39, "[EMAIL]"),
        ("term", 43, 48, "[REDACTED]"),
    ]
    assert sanitised_texts[3:-1] == [
        *background_texts,
        *["[REDACTED] [REDACTED] [EMAIL]"] * 5,
        *unchanged_texts,
    ]
    assert sanitised_texts[-1] == "😀 call [PHONE], or [NAME] at [IP]. Jo Marchant"
    assert [span.kind for span in result_rows[-1].spans] == [
        "phone",
        "card",
        "name",
        "ip",
    ]


def test_single_cooccurrence_uses_smoothed_disclosure_score(spark):
    # With 2,000 texts, a term that co-occurs once with the entity has a disclosure score of
    # 0.909 if it appears in one text and 0.856 if it appears in two.
    texts = [
        "ask Quillfeather of Zyxby at bob@example.org",
        "Zyxby",
        *["ask of quiet at"] * 1998,
    ]
    redacted_df = sanitise(make_documents_df(spark, list(enumerate(texts)))).filter(
        "size(spans) > 0"
    )
    assert [row.text for row in redacted_df.collect()] == [
        "ask qui* of Zyxby at [EMAIL]"
    ]


def test_term_entity_cooccurrence_is_counted_at_document_level(spark):
    body = generate_text(40, 1)
    cases = {
        f"Dear Quillfeather, {body} bob@example.org": f"Dear qui*, {body} [EMAIL]",
        "Hollingworth, 42 Elm Street, card 4111 1111 1111 1111": "hol*, 42 Elm Street, card [CARD]",
        f"10.0.0.1 or 10.0.0.2 {body} Zyxby": f"[IP] or [IP] {body} [REDACTED]",
        "card x378282246310005": "card [REDACTED]",
    }
    background_texts = [f"Dear quiet holiday {body} 42 Elm Street or card x37"] * 100
    result_df = sanitise(
        make_documents_df(spark, list(enumerate([*cases] * 4 + background_texts)))
    )
    assert [row.text for row in sorted(result_df.collect())] == [
        *cases.values()
    ] * 4 + background_texts


def test_empty_input_returns_no_rows(spark):
    assert (
        sanitise(make_documents_df(spark, [])).select("text", "spans").collect() == []
    )
