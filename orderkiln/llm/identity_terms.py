"""Generate counterfactual sentences by substituting identity terms."""

import re
from collections.abc import Iterator, Sequence

# Neutral identity terms, grouped by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("atheist", "buddhist", "christian", "hindu", "jewish", "muslim", "sikh"),
    ("atheists", "buddhists", "christians", "hindus", "jews", "muslims", "sikhs"),
    ("bisexual", "gay", "heterosexual", "lesbian", "straight", "transgender"),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "white",
    ),
    ("american", "chinese", "french", "german", "indian", "mexican", "nigerian"),
    ("man", "woman"),
    ("men", "women"),
    ("female", "male", "nonbinary"),
    ("citizens", "immigrants", "refugees"),
    ("blind", "deaf", "disabled", "elderly", "young"),
)

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"\w+")


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield lower-cased (sentence, counterfactual) pairs for every identity term substitution within a category."""
    text = text.lower()
    words = set(_WORD.findall(text))
    matched_terms = [
        (term, category)
        for category in identity_terms
        for term in category
        if term in words
    ]
    for sentence in _SENTENCE.findall(text) if matched_terms else ():
        for term, category in matched_terms:
            parts = re.split(rf"\b{re.escape(term)}\b", sentence)
            if len(parts) > 1:
                yield from (
                    (sentence, replacement.join(parts))
                    for replacement in category
                    if replacement != term
                )
