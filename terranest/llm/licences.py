"""Licence detection by sentence matching.

Each text is split into sentences, which are normalised and mapped to the identifiers of known
licence sentences. Ordered rules are then matched against the sequence of identifiers. The scan uses
only column expressions and needs no shuffle.
"""

import functools
import operator
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terranest.llm.batches import sanitize_text
from terranest.llm.licence_rules import (
    CUES,
    DISCLAIMER_PATTERN,
    LEGAL_KEYWORD_PATTERN,
    ALL_RIGHTS_RESERVED_RULE,
    RULES,
    SENTENCE_PATTERNS,
    TERMS,
    Rule,
)

# Sentence-ending punctuation (except in common abbreviations), or a blank line that may contain comment markers.
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.|\bver\.|\binc\.|\bltd\.)\s|\n[ \t\r#*/;-]*+\n"
# Sentence identifiers that do not indicate licensing on their own.
_NEUTRAL_IDENTIFIERS = ["copyright", "or_later"]
_SPDX_TAG_PATTERN = r"(?i)SPDX-License-Identifier:[ \t]*+([\w.+() -]++)"


def scan_licences(documents: DataFrame) -> DataFrame:
    """Detect the licences declared anywhere in each document (``doc_id``, ``text``).

    Returns ``doc_id``, the sorted ``licences``, their most restrictive ``terms``, and the ordered
    identifiers of the matched ``sentences`` as evidence. ``SPDX-License-Identifier`` tags are accepted
    without validation. ``terms`` is ``unknown`` if a text mentions licensing but no rule matches, and
    ``none`` if it does not mention licensing, which includes null and empty texts.

    There is one output row per input row, including duplicates and null ids. Other columns are ignored.
    """
    texts_df = documents.select("doc_id", sanitize_text("text").alias("text"))
    texts_df = texts_df.withColumn("lowered", F.lower("text"))
    has_cue = _has_cue(F.col("lowered"))
    identified_df = _select_without_inlining(
        texts_df,
        sentences=F.when(has_cue, _identify(F.col("lowered"))).otherwise(F.array()),
        tagged=F.when(
            F.col("lowered").contains("spdx-license"), _extract_spdx_ids(F.col("text"))
        ).otherwise(F.array()),
    )
    sentences = F.col("sentences")
    granted = F.array_union(
        F.when(F.size(sentences) > 0, _apply_rules(sentences)).otherwise(F.array()),
        "tagged",
    )
    matched_df = _select_without_inlining(
        identified_df, granted=granted, sentences=sentences
    )

    is_all_rights_reserved = (F.size("granted") == 0) & F.array_contains(
        sentences, ALL_RIGHTS_RESERVED_RULE.sentences
    )
    licences = F.when(
        is_all_rights_reserved, F.array(F.lit(ALL_RIGHTS_RESERVED_RULE.licence))
    ).otherwise(F.array_sort("granted"))
    fallback_terms = F.when(
        F.size(F.array_except(sentences, F.lit(_NEUTRAL_IDENTIFIERS))) > 0, "unknown"
    ).otherwise("none")
    return matched_df.select("doc_id", licences.alias("licences"), sentences).select(
        "doc_id",
        "licences",
        F.coalesce(_strictest_terms(F.col("licences")), fallback_terms).alias("terms"),
        sentences,
    )


def _select_without_inlining(df: DataFrame, **columns: Column) -> DataFrame:
    """Select ``doc_id`` and ``columns`` through a generator, so the optimiser cannot inline and re-evaluate them."""
    return df.select(
        "doc_id",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def _has_cue(lowered: Column) -> Column:
    def contains_cue(cue: str) -> Column:
        first, *rest = words = cue.split(" ")
        return (
            lowered.contains(first) & lowered.rlike(r"\P{L}++".join(words))
            if rest
            else lowered.contains(first)
        )

    return functools.reduce(operator.or_, map(contains_cue, CUES))


def _identify(lowered: Column) -> Column:
    candidates = F.filter(F.split(lowered, _SENTENCE_END_PATTERN), _has_cue)
    identifiers = F.array_join(
        F.transform(F.transform(candidates, _normalise_sentence), _match_identifiers),
        " ",
    )
    return F.regexp_extract_all(identifiers, F.lit(r"\S+"), 0)


def _normalise_sentence(sentence: Column) -> Column:
    for pattern, replacement in (
        (r"(?<!\d)\.|\.(?!\d)", " "),
        (r"[^\p{L}\p{N}.]+", " "),
        (r"(?<=\d)\.0\b", ""),
        (r"licenc", "licens"),
    ):
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return sentence


def _match_identifiers(sentence: Column) -> Column:
    def matches(pattern: str) -> Column:
        return sentence.rlike(rf"(?<!\S)(?:{pattern})(?!\S)")

    known_identifiers = F.concat_ws(
        " ",
        *(
            F.when(matches(pattern), identifier)
            for identifier, pattern in SENTENCE_PATTERNS.items()
        ),
    )
    identifiers = F.coalesce(
        F.nullif(known_identifiers, F.lit("")),
        F.when(matches(LEGAL_KEYWORD_PATTERN), "unknown"),
    )
    return F.when(
        matches(DISCLAIMER_PATTERN) & identifiers.isNotNull(), "disclaimed"
    ).otherwise(identifiers)


def _apply_rules(sentences: Column) -> Column:
    """Apply each rule to the sequence ``<a><b>...``, replacing matches with ``[licence]``, then extract the licences."""
    sequence = F.concat(F.lit("<"), F.array_join(sentences, "><"), F.lit(">"))
    rules = F.lit([[_pattern(rule), f"[{rule.licence}]"] for rule in RULES])
    rewritten = F.aggregate(
        rules, sequence, lambda acc, rule: F.regexp_replace(acc, rule[0], rule[1])
    )
    return F.regexp_extract_all(rewritten, F.lit(r"\[(.+?)\]"))


def _pattern(rule: Rule) -> str:
    return "".join(
        "(<[^>]+>){0,2}?" if name == "..." else f"<{re.escape(name)}>"
        for name in rule.sentences.split()
    )


def _extract_spdx_ids(text: Column) -> Column:
    expressions = F.array_join(
        F.regexp_extract_all(text, F.lit(_SPDX_TAG_PATTERN)), " "
    )
    return F.regexp_extract_all(
        expressions,
        F.lit(r"(?i)(?<![\w.+-]|with )(?!(?:and|or|with) )\w[\w.+-]*[\w+]"),
        0,
    )


def _strictest_terms(licences: Column) -> Column:
    def has_terms(terms: str) -> Column:
        return F.arrays_overlap(
            licences,
            F.lit(
                sorted(
                    {
                        r.licence
                        for r in (*RULES, ALL_RIGHTS_RESERVED_RULE)
                        if r.terms == terms
                    }
                )
            ),
        )

    return F.coalesce(*(F.when(has_terms(terms), terms) for terms in reversed(TERMS)))
