"""Licence detection by sentence matching, based on German, Manabe and Inoue (2010).

Each text is split into sentences. Each sentence is normalised and mapped to the identifier of a known licence
sentence, and ordered rules are matched against the sequence of identifiers. The scan is a single projection
of native Spark expressions, with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatch.llm.frames import let, unique_column_name, text_or_empty
from acrewatch.llm.licence_rules import (
    CATEGORIES,
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenceRule,
)

# PROSE marks a sentence with no licensing keyword; UNKNOWN marks one that has a keyword but matches no pattern.
PROSE, UNKNOWN = "prose", "unknown"

# Comment markers, bullets and clause numbers at the start of a line.
_LINE_PREFIX = r"(?m)^[ \t/*#;%!<>-]*+(?:\(?[0-9a-z][.)][ \t])?"
# Sentences are split at terminal punctuation (except in common abbreviations), at blank lines, before a list
# of conditions, and around SPDX tags.
_SENTENCE_END = r"[.!?](?<!\b(?:v|inc|ltd|corp)\.)\s|\n\r?\n|:(?<=\bmet:)"
_SPDX_TAG = "spdx-license-identifier:"
_SPDX_TAG_LINE = rf"{_SPDX_TAG}[^\n]*"
# Matches each licence but the last in an SPDX expression such as "(MIT OR Apache-2.0) AND ISC".
_SPDX_TAG_TERM = rf"((?:{_SPDX_TAG}|\G(?!\A))[ \t(]*+\S++(?: with \S++)?(?: \))?) (?:or|and) (?!later)"


def scan_licences(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Detect licences in each document's full text, adding or replacing these columns.

    - ``licences``: the sorted identifiers of the matched licences.
    - ``category``: the most restrictive of their categories, even if the text offers a choice; null if none.
    - ``evidence``: every licence-related sentence, as its zero-based ``number`` and its ``identifier``.
    - ``n_unknown``: the number of those sentences that match no pattern and may need manual review.

    Null and empty texts have no licence. Rows are processed independently, so duplicate rows and null ids
    pass through, and empty input returns no rows.
    """

    def classify_sentence(sentence: Column) -> Column:
        identifier = let(
            _normalise_sentence(sentence),
            lambda normalised: _first_match(normalised, sentence_patterns),
        )
        return F.when(_contains_any_keyword(sentence, keywords), identifier).otherwise(
            PROSE
        )

    def extract_identifiers(text: Column) -> Column:
        return F.when(
            _contains_any_keyword(text, keywords),
            F.transform(_split_sentences(text), classify_sentence),
        ).otherwise(F.array())

    def build_result(identifiers: Column) -> Column:
        indexed = F.transform(
            identifiers,
            lambda name, i: F.struct(i.alias("number"), name.alias("identifier")),
        )
        licences = F.when(
            F.size(identifiers) > 0, _apply_rules(identifiers, rules)
        ).otherwise(F.array())
        evidence = F.filter(indexed, lambda sentence: sentence.identifier != PROSE)
        return F.struct(licences.alias("licences"), evidence.alias("evidence"))

    # Explode a single-element array so that the result is evaluated once and reused by later expressions.
    temp_col = unique_column_name(docs, "found")
    identifiers = let(F.lower(text_or_empty()), extract_identifiers)
    scanned = docs.withColumn(
        temp_col, F.explode_outer(F.transform(F.array(identifiers), build_result))
    )
    result = F.col(temp_col)
    columns = {
        "licences": result.licences,
        "category": _most_restrictive(result.licences, rules),
        "evidence": result.evidence,
        "n_unknown": F.size(
            F.filter(result.evidence, lambda sentence: sentence.identifier == UNKNOWN)
        ).cast("long"),
    }
    return scanned.withColumns(columns).drop(temp_col)


def _contains_any_keyword(text: Column, keywords: Sequence[str]) -> Column:
    return reduce(or_, (text.contains(keyword) for keyword in keywords))


def _split_sentences(text: Column) -> Column:
    """Split lower-case text into single-line sentences. An SPDX tag produces one sentence per licence."""
    expanded = F.regexp_replace(
        F.regexp_replace(text, _SPDX_TAG_TERM, f"$1\n{_SPDX_TAG} "),
        _SPDX_TAG_LINE,
        "\n\n$0\n\n",
    )
    stripped = F.regexp_replace(
        F.when(text.contains(_SPDX_TAG), expanded).otherwise(text), _LINE_PREFIX, ""
    )
    sentences = F.transform(
        F.split(stripped, _SENTENCE_END),
        lambda part: F.trim(F.regexp_replace(part, r"\s+", " ")),
    )
    return F.array_remove(sentences, "")


def _normalise_sentence(sentence: Column) -> Column:
    normalised = F.replace(
        F.replace(sentence, F.lit("licenc"), F.lit("licens")),
        F.lit("©"),
        F.lit(" copyright "),
    )
    normalised = F.regexp_replace(normalised, r"(?<=[0-9])\+", " or later ")
    return F.trim(F.regexp_replace(normalised, r"[^\p{L}\p{N}]+", " "))


def _first_match(sentence: Column, patterns: Mapping[str, str]) -> Column:
    return F.coalesce(
        *(F.when(sentence.rlike(pattern), name) for name, pattern in patterns.items()),
        F.lit(UNKNOWN),
    )


def _apply_rules(identifiers: Column, rules: Sequence[LicenceRule]) -> Column:
    """Find licences by serialising identifiers as ``<a><b>`` and replacing matches with ``[licence]`` in rule order."""

    def build_pattern(rule: LicenceRule) -> str:
        terms = (term.partition("?") for term in rule.sentences.split())
        return "".join(
            f"(?:<{re.escape(name)}>){optional}" for name, optional, _ in terms
        )

    replacements = F.array(
        *(
            F.array(F.lit(build_pattern(rule)), F.lit(f"[{rule.licence}]"))
            for rule in rules
        )
    )
    sequence = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    sequence = F.regexp_replace(
        F.replace(sequence, F.lit(f"<{PROSE}>"), F.lit(" ")), " +", " "
    )
    rewritten = F.aggregate(
        replacements,
        sequence,
        lambda acc, pair: F.regexp_replace(acc, pair[0], pair[1]),
    )
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(rewritten, F.lit(r"\[([^\]]+)\]")))
    )


def _most_restrictive(licences: Column, rules: Sequence[LicenceRule]) -> Column:
    def match_category(category: str) -> Column:
        category_licences = F.array(
            *(F.lit(rule.licence) for rule in rules if rule.category == category)
        )
        return F.when(
            F.arrays_overlap(licences, category_licences.cast("array<string>")),
            category,
        )

    return F.coalesce(*map(match_category, CATEGORIES))
