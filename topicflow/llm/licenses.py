"""Find licence notices by their sentences (German et al., 2010), with SQL functions alone.

A text is normalised and cut into sentences, each known sentence is replaced by its id, and the
sequence of ids is matched against ordered rules. So a text that merely mentions a licence matches
nothing, and notices that share most of their sentences are told apart by the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.llm.frames import column, temp_column_name
from topicflow.llm.license_rules import RULES, SENTENCES, Rule

_UNKNOWN = "~"
# Copyright lines, list numbers and addresses stand between the sentences of a notice.
_MAX_UNKNOWN_BETWEEN = 3
_TEMPLATE_TOKEN_PATTERNS = {
    "(": "(?:",
    "|": "|",
    ")": ")",
    "[": "(?:",
    "]": ")?",
    "*": r"(?:\S+\s){0,14}?",
    "+": r"(?:\S+ ){0,14}?",
}


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCES,
    rules: Sequence[Rule] = RULES,
    text_col: str = "text",
) -> DataFrame:
    """Add what each whole text says about its licence. Nothing is shuffled.

    ``license_sentences`` has the ids of its known sentences in order, and ``licenses`` every licence found,
    in the order of the rules. Where several rules match from the same sentence, the first takes it. ``license``
    and ``license_kind`` are those of the first rule that matched anywhere. They are null, and ``licenses`` is
    empty, for a text that is null, empty or without a notice. Repeated rows are scanned each time, and an
    empty table stays empty.
    """
    ids = temp_column_name("ids")
    matched = temp_column_name("rules")
    patterns = [_rule_pattern(rule, sentences) for rule in rules]
    sequence = F.concat(F.array_join(ids, " "), F.lit(" "))
    notices = F.regexp_extract_all(
        sequence, F.lit(rf"\b(?=\w)(?:{'|'.join(patterns)})"), 0
    )
    rule_numbers = F.transform(
        notices, lambda notice: _first_match(notice, enumerate(patterns))
    )
    names = F.lit([rule.license for rule in rules])
    kinds = F.lit([rule.kind for rule in rules])
    findings = {
        "license": F.get(names, F.array_min(matched)),
        "license_kind": F.get(kinds, F.array_min(matched)),
        "licenses": F.array_distinct(
            F.transform(matched, lambda number: F.get(names, number))
        ),
        "license_sentences": F.array_remove(ids, _UNKNOWN),
    }
    return (
        docs.withColumn(ids, _sentence_ids(normalize_text(column(text_col)), sentences))
        .withColumn(matched, F.sort_array(rule_numbers))
        .withColumns(findings)
        .drop(ids, matched)
    )


def normalize_text(text: Column) -> Column:
    """Lower-case words, each followed by a space, or by a line feed where a sentence or a line ends."""
    lowered = F.replace(
        F.lower(F.concat_ws("", text, F.lit("\n"))), F.lit("licenc"), F.lit("licens")
    )
    broken = F.regexp_replace(lowered, r"[.!?;:]\s|\r", "\n")
    spaced = F.regexp_replace(broken, r"(?! [a-z])[^\p{L}\p{N}\n]+", " ")
    return F.regexp_replace(F.ltrim(spaced), r" ?\n\s*", "\n")


def _sentence_ids(text: Column, sentences: Mapping[str, str]) -> Column:
    """The id of each sentence. A known one may run over several lines, as notices are wrapped at will."""
    longest_first = sorted(sentences.items(), key=lambda entry: -len(entry[1]))
    patterns = {name: _sentence_pattern(template) for name, template in longest_first}
    known_or_not = F.regexp_extract_all(
        text, F.lit(rf"({'|'.join(patterns.values())})(?<=\n)|[^\n]*+\n"), 1
    )
    return F.transform(
        known_or_not,
        lambda known: F.when(known == "", _UNKNOWN).otherwise(
            _first_match(known, patterns.items())
        ),
    )


def _first_match(
    text: Column, labelled_patterns: Iterable[tuple[object, str]]
) -> Column:
    """The label of the first pattern that matches the whole text."""
    return reduce(
        lambda cases, case: cases.when(text.rlike(rf"\A(?:{case[1]})\z"), case[0]),
        labelled_patterns,
        F,
    )


def _sentence_pattern(template: str) -> str:
    return "".join(
        _TEMPLATE_TOKEN_PATTERNS.get(part, rf"{part}\s")
        for part in re.findall(r"\w+|[][()|*+]", template)
    )


def _rule_pattern(rule: Rule, sentences: Mapping[str, str]) -> str:
    pattern = ""
    for step in rule.sentences.split():
        choices = step.removesuffix("?")
        if unknown := set(choices.split("|")) - set(sentences):
            raise ValueError(
                f"the rule for {rule.license} names unknown sentences: {sorted(unknown)}"
            )
        pattern += (
            f"(?:(?:{choices}) (?:{_UNKNOWN} ){{0,{_MAX_UNKNOWN_BETWEEN}}})"
            + step.removeprefix(choices)
        )
    return pattern
