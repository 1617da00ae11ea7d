"""Match paragraphs against the standard notices and grant phrases of each licence family."""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

from tabforge.llm.license_texts import (
    ACTIVE_GRANTS,
    FIELDS,
    JOINERS,
    PASSIVE_GRANTS,
    LicenseFamily,
)

NGRAM_SIZES = (1, 2, 3)
# A grant phrase must appear within this many words before the licence name.
GRANT_WORDS = 6
TOKEN_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+")
VERSION_PATTERN = re.compile(r"v?[0-9]+")

Words = tuple[str, ...]


class TemplateMatcher:
    """Scores paragraphs against licence templates.

    A licence name alone is not a match: it must be part of a notice or follow a grant phrase.
    """

    def __init__(self, families: Mapping[str, LicenseFamily]) -> None:
        self.family_of = {
            tokens(text): name
            for name, family in families.items()
            for text in (*family.identifiers, *family.names)
        }
        self.longest = max(map(len, self.family_of), default=0)
        grants = (*PASSIVE_GRANTS, *ACTIVE_GRANTS, *FIELDS)
        self.grants = [tokens(grant.replace(" it ", " ")) for grant in grants]
        self.notices = [
            (name, _ngrams(words), name in dict(self._mentions(words)))
            for name, family in families.items()
            for words in map(tokens, family.notices)
        ]

    def similarities(self, paragraph: str) -> dict[str, float]:
        """Return each family's best match ratio over notice n-grams and grant phrase words."""
        words = tokens(paragraph)
        scores = defaultdict(float)
        for family, context in self._mentions(words):
            scores[family] = max(
                scores[family],
                *[_grant_match_ratio(grant, context) for grant in self.grants],
            )
        mentioned_families = set(scores)
        ngrams = _ngrams(words)
        for family, notice, requires_name in self.notices:
            if family in mentioned_families or not requires_name:
                scores[family] = max(scores[family], len(notice & ngrams) / len(notice))
        return scores

    def _mentions(self, words: Words) -> Iterator[tuple[str, Sequence[str]]]:
        """Yield the family and preceding context of each licence name, using the longest match.

        The context omits joiners and other licence names, so names in a list share one context.
        """
        context, pos = [], 0
        while pos < len(words):
            spans = (words[pos : pos + length] for length in range(self.longest, 0, -1))
            if name := next(filter(self.family_of.__contains__, spans), ()):
                yield self.family_of[name], context[-GRANT_WORDS:]
            elif not _is_joiner(
                words[pos], is_first=pos == 0 or context[-1:] == [words[pos - 1]]
            ):
                context.append(words[pos])
            pos += len(name) or 1


def tokens(text: str) -> Words:
    """Tokenize text into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z."""
    return tuple(map(bytes.decode, TOKEN_PATTERN.findall(text.encode().lower())))


def _is_joiner(word: str, is_first: bool) -> bool:
    """Return whether a word is a connector or version number to skip when matching grants.

    "Licence" and "license" count only after a name or another joiner, since elsewhere they may
    start a field such as ``License:``.
    """
    if word in ("licence", "license"):
        return not is_first
    return word in JOINERS or bool(VERSION_PATTERN.fullmatch(word))


def _ngrams(words: Words) -> set[Words]:
    return {words[i : i + n] for n in NGRAM_SIZES for i in range(len(words) - n + 1)}


def _grant_match_ratio(grant: Words, context: Sequence[str]) -> float:
    """Return the fraction of a grant's words found in order, scanning ``context`` backwards.

    The result is 0 unless the grant and the context end with the same word.
    """
    if not context or context[-1] != grant[-1]:
        return 0.0
    remaining = reversed(context)
    return sum(word in remaining for word in reversed(grant)) / len(grant)
