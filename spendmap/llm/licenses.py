"""License detection with ordered signature rules, using only SQL functions and no shuffle.

Text is normalized to lowercase words separated by single spaces, and signature patterns target that
form. A pattern is evaluated only if the text contains its keyword, so most texts skip all patterns.

When detections overlap, the higher-priority one suppresses the other, so "GNU Lesser General Public
License" is not reported as the GPL. At equal priority, a detection suppresses any that it contains.
If two cover the same span, the earlier signature takes precedence.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial
from importlib.resources import files
from string import ascii_lowercase, digits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendmap.functions.columns import ColumnOrName, as_column
from spendmap.llm.expressions import let, indices_where

# After lowercasing, word characters are ASCII letters, digits and all non-ASCII characters.
_SEPARATORS = "".join(
    rf"\x{n:02X}" for n in range(128) if chr(n) not in ascii_lowercase + digits
)

# Matches any run of separators except a single space, the common case that needs no replacement.
_IRREGULAR_GAP = f"[{_SEPARATORS}](?:[{_SEPARATORS}]+|(?<! ))"

_RULES_TYPE = "array<struct<signature:int,label:string,priority:int,keyword:string,pattern:string>>"


class Signature(NamedTuple):
    """A Java regex that matches whole words. Every match must contain ``keyword``.

    ``priority`` ranges from 1 to 100. A signature without a label only suppresses others.
    """

    label: str | None
    priority: int
    keyword: str
    pattern: str


def load_default_signatures() -> list[Signature]:
    """Load the signatures from ``license_signatures.txt`` in file order."""
    lines = (
        files(__package__)
        .joinpath("license_signatures.txt")
        .read_text("utf-8")
        .splitlines()
    )
    rows = (
        line.split(maxsplit=3) for line in lines if line and not line.startswith("#")
    )
    return [
        Signature(None if label == "-" else label, int(priority), keyword, pattern)
        for label, priority, keyword, pattern in rows
    ]


def scan_licenses(
    text: ColumnOrName, signatures: Sequence[Signature] | None = None
) -> Column:
    """Scan ``text`` and return a struct of ``n_words``, ``detections``, ``labels`` and ``score``.

    Each detection has ``start`` and ``end`` (zero-based, inclusive word indices), ``signature``
    (an index into ``signatures``), ``label``, ``priority`` and ``suppressed``. ``labels`` holds the
    sorted, distinct unsuppressed labels, and ``score`` is their highest priority divided by 100.
    Null text is treated as empty. The score is 0 if there are no labels.
    """
    signatures = load_default_signatures() if signatures is None else signatures
    rules = [
        {**rule._asdict(), "signature": index, "pattern": f" ({rule.pattern})(?= )"}
        for index, rule in enumerate(signatures)
    ]
    rules_col = F.from_json(F.lit(json.dumps(rules)), _RULES_TYPE)
    keywords = F.array_distinct(rules_col["keyword"])

    def scan(normalized: Column, words: Column) -> Column:
        detections = let(
            F.array_intersect(words, keywords),
            lambda hits: let(
                _find_matches(normalized, _prefilter_rules(rules_col, hits)),
                _resolve_overlaps,
            ),
        )
        return let(
            detections, lambda detections: _summarize_detections(words, detections)
        )

    return let(
        _normalize_text(as_column(text)),
        lambda normalized: let(_split_words(normalized), partial(scan, normalized)),
    )


def _normalize_text(text: Column) -> Column:
    """Lowercase the text and leave exactly one space before, between and after its words."""
    padded = F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" "))
    return F.regexp_replace(padded, _IRREGULAR_GAP, " ")


def _split_words(normalized: Column) -> Column:
    """Split on spaces, which is much cheaper than extracting each word with a regex."""
    return F.when(normalized != " ", F.split(F.trim(normalized), " ")).otherwise(
        F.array()
    )


def _prefilter_rules(rules: Column, keyword_hits: Column) -> Column:
    candidate_rules = F.filter(
        rules, lambda rule: F.array_contains(keyword_hits, rule["keyword"])
    )
    return F.when(F.size(keyword_hits) > 0, candidate_rules).otherwise(F.array())


def _find_matches(normalized: Column, rules: Column) -> Column:
    """Return all rule matches, sorted by start position.

    Brackets cannot occur in normalized text, so they are safe to use as match delimiters.
    """

    def find_rule_matches(rule: Column) -> Column:
        def build_detections(marked_words: Column) -> Column:
            return F.zip_with(
                indices_where(marked_words, lambda word: word.startswith("[")),
                indices_where(marked_words, lambda word: word.endswith("]")),
                lambda start, end: F.struct(
                    start.alias("start"),
                    end.alias("end"),
                    *(
                        rule[name].alias(name)
                        for name in ("signature", "label", "priority")
                    ),
                ),
            )

        bracketed = F.regexp_replace(normalized, rule["pattern"], F.lit(" [$1]"))
        return let(F.split(F.trim(bracketed), " "), build_detections)

    matching_rules = F.filter(
        rules, lambda rule: F.regexp_like(normalized, rule["pattern"])
    )
    return F.sort_array(F.flatten(F.transform(matching_rules, find_rule_matches)))


def _resolve_overlaps(detections: Column) -> Column:
    """Add a ``suppressed`` flag to each detection.

    Matches of the same signature are disjoint, so a detection can only overlap nearby entries in
    the sorted array. This keeps the cost linear even for text made up entirely of license notices.
    """
    max_length = F.array_max(
        F.transform(detections, lambda d: d["end"] - d["start"] + 1)
    )

    def flag_suppressed(radius: Column) -> Column:
        def with_flag(detection: Column, index: Column) -> Column:
            neighbors = F.slice(
                detections, F.greatest(index - radius, F.lit(0)) + 1, 2 * radius + 1
            )
            return detection.withField(
                "suppressed",
                F.exists(neighbors, lambda other: _suppresses(other, detection)),
            )

        return F.transform(detections, with_flag)

    return let(
        max_length * F.size(F.array_distinct(detections["signature"])), flag_suppressed
    )


def _suppresses(detection: Column, other: Column) -> Column:
    overlaps = (detection["start"] <= other["end"]) & (
        other["start"] <= detection["end"]
    )
    contains = (detection["start"] <= other["start"]) & (
        other["end"] <= detection["end"]
    )
    is_longer = detection["end"] - detection["start"] > other["end"] - other["start"]
    by_containment = contains & (
        is_longer | (detection["signature"] < other["signature"])
    )
    return (overlaps & (detection["priority"] > other["priority"])) | (
        by_containment & (detection["priority"] == other["priority"])
    )


def _summarize_detections(words: Column, detections: Column) -> Column:
    active_detections = F.filter(
        detections, lambda d: ~d["suppressed"] & d["label"].isNotNull()
    )
    return F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        detections.alias("detections"),
        F.sort_array(F.array_distinct(active_detections["label"])).alias("labels"),
        (F.zeroifnull(F.array_max(active_detections["priority"])) / 100).alias("score"),
    )
