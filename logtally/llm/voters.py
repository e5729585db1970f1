"""Lexicon and regex labeling functions for weak supervision. Each is a noisy signal that votes toxic or abstains."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logtally.llm.text import iter_text_blocks, each_value

STEM_LENGTHS = (4, 5, 7)
STEM_MARKER = "*"

_WORD_PATTERN = re.compile(r"\w+")


class Voter(NamedTuple):
    """Votes toxic if a text contains any of the ``terms`` (see :func:`extract_terms`) or matches the RE2 ``pattern``."""

    name: str
    terms: frozenset[str] = frozenset()
    pattern: str | None = None


def make_lexicon_voter(name: str, words: str) -> Voter:
    """Create a voter from a space-separated list of lowercase words."""
    return Voter(name, frozenset(words.split()))


# Common English abusive terms and writing patterns. Other languages are learned from labeled data.
DEFAULT_VOTERS = (
    make_lexicon_voter(
        "name-calling",
        "idiot idiots moron morons imbecile loser losers jerk clown fool dumbass creep",
    ),
    make_lexicon_voter(
        "contempt", "stupid dumb pathetic worthless disgusting useless brainless ugly"
    ),
    make_lexicon_voter(
        "dehumanising", "scum scumbag trash garbage vermin filth parasite subhuman"
    ),
    make_lexicon_voter("profanity", "fuck fucking shit bullshit bitch bastard asshole"),
    Voter("threat", pattern=r"(?i)\b(kill|hurt|shoot) (you|yourself)\b|\bgo die\b"),
    Voter(
        "dismissal", pattern=r"(?i)\b(shut up|get lost|screw you|i hate you|you suck)\b"
    ),
    Voter("masked word", pattern=r"(?i)\b(f\*+c?k|sh[*!1]t|b[*!1]tch|a\$\$|id[*!1]ot)"),
    Voter("shouting", pattern=r"\b([A-Z]{2,} ){2,}[A-Z]{2,}!"),
)


def extract_terms(text: bytes) -> set[str]:
    """Return the distinct lowercase words in the full text, plus their stems (fixed-length prefixes followed by ``*``)."""
    words: set[str] = set()
    for block in iter_text_blocks(text):
        words.update(_WORD_PATTERN.findall(block.decode(errors="replace").lower()))
    words.update(
        [
            word[:length] + STEM_MARKER
            for length in STEM_LENGTHS
            for word in words
            if len(word) >= length
        ]
    )
    return words


def compute_vote_matrix(voters: Sequence[Voter], texts: pa.Array) -> np.ndarray:
    """Return a matrix of shape ``(n_texts, n_voters)`` with 1 where the voter matches the text and 0 otherwise."""
    votes = np.zeros((len(texts), len(voters)), np.int64)
    vocabulary = frozenset().union(*(voter.terms for voter in voters))
    for row, text in enumerate(each_value(texts)):
        if matched_terms := extract_terms(text) & vocabulary:
            votes[row] = [not matched_terms.isdisjoint(voter.terms) for voter in voters]
    for column, voter in enumerate(voters):
        if voter.pattern:
            votes[:, column] |= pc.match_substring_regex(texts, voter.pattern).to_numpy(
                zero_copy_only=False
            )
    return votes
