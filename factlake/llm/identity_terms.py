"""Demographic identity terms and counterfactual text generation by term substitution."""

from __future__ import annotations

import re
from collections.abc import Sequence

# Neutral English identity terms. Terms in the same group are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("girl", "boy"),
    ("girls", "boys"),
    ("female", "male", "nonbinary", "transgender"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual"),
    (
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
        "atheist",
    ),
    (
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
        "atheists",
    ),
    ("arab", "asian", "black", "hispanic", "indigenous", "latino", "white"),
    ("african", "american", "chinese", "european", "indian", "japanese", "mexican"),
    ("africans", "americans", "arabs", "asians", "europeans", "indians", "mexicans"),
    ("immigrant", "refugee", "foreigner", "citizen"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)


class IdentitySwap:
    """Replaces each identity term in a text with another term from the same group."""

    def __init__(self, groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> None:
        self._others = {
            term.lower(): (*group[index + 1 :], *group[:index])
            for group in groups
            for index, term in enumerate(group)
            if len(group) > 1
        }
        alternation = "|".join(map(re.escape, self._others))
        self._pattern = re.compile(rf"(?<![^\W_])(?:{alternation})(?![^\W_])")

    def __call__(self, text: str, variant: int) -> str:
        """Lowercase the text and apply the replacements selected by ``variant``."""

        def get_replacement(match: re.Match) -> str:
            replacements = self._others[match[0]]
            return replacements[variant % len(replacements)]

        lowered = text.lower()
        if not any(term in lowered for term in self._others):
            return lowered
        return self._pattern.sub(get_replacement, lowered)
