"""Sentence-based licence detection for documents.

Text is split into sentences. Those containing legal keywords are normalised and mapped to the
identifiers of known licence sentences, and the identifier sequence is matched against ordered rules
(see ``license_rules``). The scan is a single Spark SQL projection and requires no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverpay.llm.license_rules import (
    LEGAL_WORDS,
    RULES,
    SENTENCES,
    UNKNOWN_TERMS,
    USAGES,
)

UNKNOWN = "Unknown"

# Sentence boundary: terminal punctuation followed by whitespace (except in "v. 2.0"), or a line
# that is blank apart from comment markers. A single newline is not a boundary, as notices wrap.
_SENTENCE_END = r"[.!?](?<!\bv\.)[\"')]*+\s|\n[ \t\r#*/;-]*+\n"


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Detect the licences declared anywhere in each row's ``text``.

    Returns ``doc_id``, the distinct ``licenses`` in order of appearance, the recognised
    ``sentence_ids``, and the ``usage`` of the most restrictive licence granted. Without a grant,
    usage is ``reserved`` if the rights are reserved, ``unknown`` if legal sentences match no rule,
    and ``none`` otherwise, including for null or empty text. Rows are scanned independently, so
    null and duplicate ids pass through. Other columns are ignored, and empty input produces empty
    output.
    """
    recognised = documents.select(
        "doc_id", _extract_sentence_ids(F.col("text")).alias("sentence_ids")
    )
    matched = recognised.withColumn("licenses", _match_licenses(F.col("sentence_ids")))
    usage = _classify_usage(F.col("licenses"), F.col("sentence_ids"))
    return matched.select("doc_id", "licenses", usage.alias("usage"), "sentence_ids")


def _extract_sentence_ids(text: Column) -> Column:
    sentences = F.split(F.lower(F.coalesce(text, F.lit(""))), _SENTENCE_END)
    candidates = F.filter(
        sentences, lambda sentence: sentence.rlike("|".join(LEGAL_WORDS))
    )
    return F.flatten(
        F.transform(
            F.transform(candidates, _normalise_sentence), _match_known_sentences
        )
    )


def _normalise_sentence(sentence: Column) -> Column:
    cleaned = F.regexp_replace(sentence, "[^a-z0-9]+", " ")
    return F.replace(cleaned, F.lit("licenc"), F.lit("licens"))


def _match_known_sentences(sentence: Column) -> Column:
    """Return matching sentence ids by position; several can match if a notice lacks full stops."""
    matches = [
        F.struct(
            F.regexp_instr(sentence, F.lit(rf"\b{pattern}\b")).alias("place"),
            F.lit(identifier).alias("identifier"),
        )
        for identifier, pattern in SENTENCES.items()
    ]
    matched_ids = F.sort_array(
        F.filter(F.array(*matches), lambda m: m.place > 0)
    ).identifier
    has_terms = sentence.rlike(rf"\b(?:{UNKNOWN_TERMS})\b")
    return F.coalesce(
        F.nullif(matched_ids, F.array().cast("array<string>")),
        F.when(has_terms, F.array(F.lit(UNKNOWN))).otherwise(F.array()),
    )


def _match_licenses(sentence_ids: Column) -> Column:
    """Find licences by encoding the ids as ``<a><b>`` and replacing each rule's match in order."""
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    for rule in RULES:
        rule_sequence = "".join(
            f"<{identifier}>" for identifier in rule.sentences.split()
        )
        sequence = F.replace(sequence, F.lit(rule_sequence), F.lit(f"[{rule.license}]"))
    return F.array_distinct(F.regexp_extract_all(sequence, F.lit(r"\[([^\]]+)\]")))


def _classify_usage(licenses: Column, sentence_ids: Column) -> Column:
    def match_usage(usage: str) -> Column:
        license_names = sorted({rule.license for rule in RULES if rule.usage == usage})
        return F.when(F.arrays_overlap(licenses, F.lit(license_names)), usage)

    fallback = F.when(F.size(sentence_ids) > 0, "unknown").otherwise("none")
    return F.coalesce(*map(match_usage, (*USAGES, "reserved")), fallback)
