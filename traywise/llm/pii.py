"""Redacts PII and the terms that could re-identify it, using only native Spark expressions.

Identifiers are detected with regexes. Masking them is not enough if a rare surname or street in the
same text identifies the same person. Following Sánchez and Batet, "C-sanitized" (2016), a term's
disclosure of an entity is their pointwise mutual information in the corpus, divided by the
entity's information content. It approaches 1 if every document with the term mentions the entity,
and is 0 if the two are independent. Counts are smoothed, so a single co-occurrence is weaker
evidence than many. A term that reaches the disclosure threshold is replaced by a generalised form
if that form is safe, and is redacted otherwise.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    format_string,
    inline,
    lead,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from traywise.llm.documents import (
    DOC_KEY,
    TERM_CHARACTERS,
    select_keyed_texts,
    extract_terms,
    join_texts,
    unpack_results,
    join_results,
)
from traywise.llm.scratch import ScratchDirectory
from traywise.operators.distribution import with_column_no_pushdown

# A cheap prefilter regex and the full regex for each identifier. The lookbehinds and possessive
# quantifiers do not affect matches. They prevent quadratic time or stack overflow on long runs.
IDENTIFIER_PATTERNS = {
    "email": (
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    "ip": (r"\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": ("[0-9]", r"[0-9](?:[ -]?[0-9])++"),
    "phone": (r"\+", r"\+[0-9][ ().0-9-]+[0-9]"),
}

# Tie-break order for spans with the same start offset.
PII_KINDS = (*IDENTIFIER_PATTERNS, "name", "term")

REDACTION_PLACEHOLDER = "[REDACTED]"

# Smoothing prior: extra pseudo-documents per term, which mention an entity at its base rate.
_PRIOR_DOCUMENTS = 1

_IPV4_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def first_letters(term: Column) -> Column:
    """Generalise a term to its prefix, e.g. "hollingworth" to "hol*".

    This is the default generalisation because it needs no taxonomy.
    """
    return concat(substring(term, 1, 3), lit("*"))


def sanitise(
    docs: DataFrame,
    names: Sequence[str] = (),
    *,
    max_disclosure: float = 0.9,
    generalise: Callable[[Column], Column] = first_letters,
) -> DataFrame:
    """Redact PII in ``text`` and record the replacements in ``spans``.

    The protected entities are email addresses, IPv4 addresses, card numbers that pass the Luhn
    check, international phone numbers, and any given ``names`` (case-insensitive). In a document
    that mentions an entity, every occurrence of a term is masked if its disclosure of the entity
    is at least ``max_disclosure``, with no minimum co-occurrence count. Duplicate documents are
    all counted. A document that mentions no entity is unchanged, including one with null text.

    ``generalise`` maps a lowercase term to a broader form, which must not itself look like a
    term. Each span has a ``kind`` from :data:`PII_KINDS`, a ``start`` and an exclusive ``end`` in
    code points of the input, and a ``replacement``. Spans are sorted by start, then kind. Where
    spans overlap, all identifiers are listed and the first span's replacement covers them. See
    ``documents`` for how edge-case rows are handled.
    """
    texts = select_keyed_texts(docs)
    with ScratchDirectory(docs.sparkSession, "pii") as scratch:
        mentions = scratch.write(_find_entity_mentions(texts, names))
        doc_entities = scratch.write(_group_entities_by_document(mentions, scratch))
        pii_docs = scratch.write(
            join_texts(texts, doc_entities, mentions.count()).dropDuplicates(DOC_KEY)
        )
        disclosures = _compute_disclosure_scores(texts, pii_docs, generalise, scratch)
        unsafe_forms = scratch.write(
            disclosures.filter(col("disclosure") >= max_disclosure)
        )
        replacements = scratch.write(
            _build_replacement_maps(pii_docs, unsafe_forms, generalise)
        )
        term_spans = _find_term_spans(pii_docs.join(replacements, DOC_KEY))
        identifier_spans = mentions.select(
            *DOC_KEY, "start", "end", "kind", format_string("[%s]", upper("kind"))
        )
        spans = scratch.keep(
            _group_spans_by_document(term_spans.union(identifier_spans))
        )
    return _redact(join_results(docs, spans))


def _find_entity_mentions(texts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each entity mention with its offsets and its document's row count (``copies``)."""
    patterns = dict(IDENTIFIER_PATTERNS)
    if names_regex := "|".join(
        map(re.escape, sorted(filter(None, names), key=len, reverse=True))
    ):
        patterns["name"] = (
            "",
            f"(?iu)(?<![{TERM_CHARACTERS}])(?:{names_regex})(?![{TERM_CHARACTERS}])",
        )
    text = col("text")
    extractions = (
        struct(
            lit(kind).alias("kind"),
            lit(pattern).alias("pattern"),
            when(
                text.rlike(prefilter), regexp_extract_all(text, lit(pattern), 0)
            ).alias("values"),
        )
        for kind, (prefilter, pattern) in patterns.items()
    )
    extracted = texts.select("*", inline(array(*extractions))).filter(
        size("values") > 0
    )
    extracted = with_column_no_pushdown(extracted, "gaps", split(text, col("pattern")))

    def build_match_struct(value: Column, index: Column) -> Column:
        step = length(col("gaps")[index]) + length(value)
        fields = {"number": index, "value": value, "step": step}
        return struct(*(field.alias(name) for name, field in fields.items()))

    matches = extracted.select(
        *DOC_KEY, "kind", inline(transform("values", build_match_struct))
    )
    matches = matches.groupBy(matches.columns).agg(count("*").alias("copies"))
    end = F.sum("step").over(Window.partitionBy(*DOC_KEY, "kind").orderBy("number"))
    kind, value = col("kind"), col("value")
    digits = regexp_replace(value, "[^0-9]", "")
    is_valid = (
        when(
            kind == "ip",
            value.rlike(rf"^(?>{_IPV4_OCTET_PATTERN}\.){{3}}{_IPV4_OCTET_PATTERN}$"),
        )
        .when(
            kind == "card", when(length(digits).between(12, 19), _passes_luhn(digits))
        )
        .when(kind == "phone", length(digits).between(9, 15))
        .otherwise(True)
    )
    normalised_value = when(kind.isin("card", "phone"), digits).otherwise(lower(value))
    valid_matches = matches.withColumn("end", end).filter(is_valid)
    return valid_matches.select(
        *DOC_KEY,
        "copies",
        "kind",
        (col("end") - length(value)).alias("start"),
        "end",
        xxhash64(kind, normalised_value).alias("entity"),
    )


def _passes_luhn(digits: Column) -> Column:
    def add_digit(acc: Column, position: Column) -> Column:
        value = substring(digits, -position, 1).cast("int") * (2 - position % 2)
        return acc + value - when(value > 9, 9).otherwise(0)

    return aggregate(sequence(lit(1), length(digits)), lit(0), add_digit) % 10 == 0


def _group_entities_by_document(
    mentions: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Collect the ``entities`` each document mentions, along with their document frequencies.

    Entities that occur in exactly the same documents have the same counts, so they share one id.
    A long list of addresses that occur nowhere else is therefore paired with its terms once rather
    than once per address.
    """
    pairs = scratch.write(mentions.select(*DOC_KEY, "copies", "entity").distinct())
    stats_struct = struct(
        bit_xor(xxhash64(*DOC_KEY)).alias("entity"),
        F.sum("copies").alias("with_entity"),
    )
    entity_stats = scratch.write(
        pairs.groupBy("entity").agg(stats_struct.alias("counted"))
    )
    grouped = pairs.join(entity_stats, "entity").groupBy(*DOC_KEY, "copies")
    return grouped.agg(collect_set("counted").alias("entities"))


def _compute_disclosure_scores(
    texts: DataFrame,
    pii_docs: DataFrame,
    generalise: Callable[[Column], Column],
    scratch: ScratchDirectory,
) -> DataFrame:
    """Score the disclosure of each co-occurring entity and ``form`` (a term or its generalisation)."""

    def explode_forms(df: DataFrame, *keep_cols: str) -> DataFrame:
        terms = df.select(
            *keep_cols, array_distinct(extract_terms("text")).alias("terms")
        )
        all_forms = concat("terms", array_distinct(transform("terms", generalise)))
        return terms.select(*keep_cols, explode(all_forms).alias("form"))

    pairs = explode_forms(pii_docs, "copies", "entities").select(
        "copies", "form", inline("entities")
    )
    cooccurrences = pairs.groupBy("entity", "with_entity", "form")
    cooccurrences = cooccurrences.agg(F.sum("copies").alias("with_both"))
    frequencies = (
        explode_forms(texts).groupBy("form").agg(count("*").alias("with_form"))
    )

    counts = scratch.write(cooccurrences).join(scratch.write(frequencies), "form")
    p_entity = col("with_entity") / texts.count()
    smoothed_count = col("with_both") + _PRIOR_DOCUMENTS * p_entity
    p_entity_given_form = smoothed_count / (col("with_form") + _PRIOR_DOCUMENTS)
    information_content = -log(p_entity)
    pmi = log(p_entity_given_form / p_entity)
    return counts.select(
        "entity", "form", try_divide(pmi, information_content).alias("disclosure")
    )


def _build_replacement_maps(
    pii_docs: DataFrame, unsafe_forms: DataFrame, generalise: Callable[[Column], Column]
) -> DataFrame:
    """Build a map from unsafe terms to their replacements for each document."""
    pairs = pii_docs.select(
        *DOC_KEY,
        "entities",
        explode(array_distinct(extract_terms("text"))).alias("term"),
    )
    pairs = pairs.select(*DOC_KEY, "term", explode("entities.entity").alias("entity"))
    unsafe_terms = pairs.join(
        unsafe_forms.withColumnRenamed("form", "term"), ["entity", "term"], "left_semi"
    )
    generalised = unsafe_terms.withColumn("broader", generalise(col("term"))).join(
        unsafe_forms.withColumnRenamed("form", "broader"), ["entity", "broader"], "left"
    )
    safe_form = when(count("disclosure") == 0, col("broader"))
    replacements = generalised.groupBy(*DOC_KEY, "term", "broader").agg(
        coalesce(safe_form, lit(REDACTION_PLACEHOLDER)).alias("replacement")
    )
    entries = collect_list(struct("term", "replacement"))
    return replacements.groupBy(*DOC_KEY).agg(
        map_from_entries(entries).alias("replacements")
    )


def _find_term_spans(texts: DataFrame) -> DataFrame:
    """Return a span for every occurrence of a term in the document's ``replacements`` map."""
    separators = split("text", f"[{TERM_CHARACTERS}]+")
    words = regexp_extract_all("text", lit(f"[{TERM_CHARACTERS}]+"), 0)

    def build_word_struct(word: Column, separator: Column) -> Column:
        return struct(
            length(word).alias("size"),
            (length(separator) + length(word)).alias("step"),
            try_element_at("replacements", lower(word)).alias("replacement"),
        )

    exploded = posexplode(zip_with(words, separators, build_word_struct)).alias(
        "number", "word"
    )
    word_rows = texts.select(*DOC_KEY, exploded).select(*DOC_KEY, "number", "word.*")
    with_offsets = word_rows.withColumn(
        "end", F.sum("step").over(Window.partitionBy(*DOC_KEY).orderBy("number"))
    )
    return with_offsets.filter("replacement IS NOT NULL").selectExpr(
        *DOC_KEY, "`end` - size AS start", "`end`", "'term' AS kind", "replacement"
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's sorted spans. ``covered`` is the maximum end of preceding spans."""
    ranked = spans.withColumn("rank", array_position(lit(list(PII_KINDS)), col("kind")))
    window = Window.partitionBy(*DOC_KEY).orderBy("start", "rank")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = ranked.withColumn("covered", coalesce(max_previous_end, lit(0)))
    # Fully redact a term that overlaps an identifier, as its generalisation could leak part of it.
    overlaps_next = (col("kind") == "term") & (lead("start").over(window) < col("end"))
    replacement = when(overlaps_next, REDACTION_PLACEHOLDER).otherwise(
        col("replacement")
    )
    ranked = ranked.withColumn("replacement", replacement)
    span = struct("start", "rank", "end", "kind", "replacement", "covered")
    filtered = ranked.filter("kind <> 'term' OR `end` > covered")
    return filtered.groupBy(*DOC_KEY).agg(sort_array(collect_list(span)).alias("spans"))


def _redact(df: DataFrame) -> DataFrame:
    text, spans = col("row.text"), col("spans")
    # Use a character array: a UTF-8 substring scans from the start, but an array slice does not.
    df = with_column_no_pushdown(
        df, "characters", when(spans.isNotNull(), split(text, ""))
    )

    def slice_text(start: Column, end: Column) -> Column:
        chars = F.slice(
            "characters", (start + 1).cast("int"), (end - start).cast("int")
        )
        return array_join(chars, "")

    def render_segment(span: Column) -> Column:
        segment = concat(
            slice_text(span["covered"], span["start"]), span["replacement"]
        )
        return when(span["start"] >= span["covered"], segment)

    def to_output_span(span: Column) -> Column:
        return struct(
            *(
                span[name].alias(name)
                for name in ("kind", "start", "end", "replacement")
            )
        )

    tail = slice_text(array_max(spans["end"]), size("characters"))
    redacted_text = concat(array_join(transform(spans, render_segment), ""), tail)
    return unpack_results(
        df,
        text=when(spans.isNotNull(), redacted_text).otherwise(text),
        spans=coalesce(transform(spans, to_output_span), array()),
    )
