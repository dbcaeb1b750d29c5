"""Ordered keyword rules, compiled to a single CASE expression."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from socialmart.functions.literals import sql_text


def has_keyword(upper_text: str, keyword: str, whole_word: bool = False) -> str:
    """Build a SQL predicate that checks whether the uppercased text contains `keyword`.

    With `whole_word`, the match must not be adjacent to an ASCII letter or digit.
    """
    contains_expr = f"contains({upper_text}, {sql_text(keyword)})"
    if not whole_word:
        return contains_expr
    whole_word_pattern = f"(?<![A-Za-z0-9]){re.escape(keyword)}(?![A-Za-z0-9])"
    return f"({contains_expr} AND {upper_text} RLIKE {sql_text(whole_word_pattern)})"


@dataclass(frozen=True)
class RuleSet:
    """Ordered pairs of a label and its uppercase keywords. The first matching rule applies."""

    rules: Sequence[tuple[str, Sequence[str]]]
    default: str

    @property
    def labels(self) -> list[str]:
        """Distinct labels in rule order, followed by the default if no rule uses it."""
        return list(dict.fromkeys([*(label for label, _ in self.rules), self.default]))

    @property
    def keywords(self) -> list[tuple[str, str]]:
        """All (keyword, label) pairs in rule order."""
        return [
            (keyword, label) for label, keywords in self.rules for keyword in keywords
        ]

    def label(self, upper_text: str, whole_word: bool = False) -> Column:
        """Classify the already uppercased column `upper_text`. Null text gets the default label."""
        branches = [
            f"WHEN {has_keyword(upper_text, keyword, whole_word)} THEN {sql_text(label)}"
            for keyword, label in self.keywords
        ]
        if not branches:
            return F.lit(self.default)
        return F.expr(f"CASE {' '.join(branches)} ELSE {sql_text(self.default)} END")
