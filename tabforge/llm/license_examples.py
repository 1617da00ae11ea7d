"""Synthetic training examples for the licence classifier, built from templates and corpus text."""

import random
import string
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from tabforge.llm import license_texts as wording
from tabforge.llm.license_texts import LicenseFamily


class Example(NamedTuple):
    """A paragraph labelled with whether it is a licence notice and the known families it grants."""

    text: str
    is_notice: bool = False
    families: Sequence[str] = ()


class ExampleGenerator:
    """Generates licence notices and hard negatives with the same kinds of surrounding text."""

    def __init__(
        self, families: Mapping[str, LicenseFamily], prose: Sequence[str], seed: int
    ) -> None:
        self.families = families
        self.prose = prose or [""]
        self.chance = random.Random(seed)
        self.named = [name for name, family in families.items() if family.names]

    def batch(self) -> Iterator[Example]:
        """Yield one notice per family, multi-licence and unknown-licence notices, and negatives.

        With the default families, positives and negatives are roughly balanced.
        """
        choice = self.chance.choice
        notices = [(self._notice(name), [name]) for name in self.families]
        for generate in (self._grant, self._grant, self._tag):
            sampled_families = self.chance.choices(self.named, k=2)
            notices.append((generate(sampled_families), sampled_families))
        rights = ", ".join(
            self.chance.sample(wording.RIGHTS, self.chance.randint(1, 4))
        )
        notices += [(choice(wording.NAMELESS_GRANTS).format(rights), [])]
        notices += [(self._grant([None]), []) for _ in range(2)]
        for text, families in notices:
            may_reserve = all(self.families[name].names for name in families)
            yield Example(self._in_context(text, may_reserve), True, families)

        negatives = [choice(self.prose), self._made_up_word()]
        for n_sentences in (1, 1, 1, 3):
            family = choice([*self.named, None])
            templates = choice(wording.MENTIONS), choice(wording.CLAUSES)
            negatives += [template.format(self._name(family)) for template in templates]
            negatives += [self._grant([family], choice(wording.NEGATIONS))]
            negatives += [
                " ".join(self.chance.sample(wording.HARD_NEGATIVES, n_sentences))
            ]
        yield from (
            Example(self._in_context(text, may_reserve=False)) for text in negatives
        )

    def _notice(self, name: str) -> str:
        family = self.families[name]
        variants = [self._damaged(notice) for notice in family.notices]
        if family.names:
            variants += [self._tag([name]), *[self._grant([name]) for _ in range(5)]]
        return self.chance.choice(variants)

    def _grant(
        self, families: Sequence[str | None], negation: str | None = None
    ) -> str:
        choice = self.chance.choice
        passive = choice(wording.PASSIVE_GRANTS)
        prefixes = [
            f"{choice(wording.WORKS)} {negation or choice(['is', 'are'])} {passive}"
        ] * 3
        if not negation:
            prefixes += [
                passive,
                passive,
                f"{choice(wording.USERS)} {choice(wording.ACTIVE_GRANTS)}",
            ]
            prefixes += [prefixes[-1], choice(wording.FIELDS)]
        names = choice([" or ", " or the ", " and the "]).join(
            map(self._name, families)
        )
        return f"{choice(prefixes)} {choice(wording.ARTICLES)} {names}{choice(wording.ENDINGS)}"

    def _tag(self, families: Sequence[str]) -> str:
        specs = (self.families[name] for name in families)
        identifiers = [
            self.chance.choice(spec.identifiers or spec.names) for spec in specs
        ]
        return f"{wording.SPDX_FIELD} {self.chance.choice([' OR ', ' AND ']).join(identifiers)}"

    def _name(self, family: str | None) -> str:
        choice = self.chance.choice
        suffix = choice(["License", "Licence", "Public License", "Free License"])
        name = (
            choice(self.families[family].names)
            if family
            else f"{self._made_up_word()} {suffix}"
        )
        return name + choice(wording.VERSIONS)

    def _made_up_word(self) -> str:
        return "".join(self.chance.choices(string.ascii_lowercase, k=7))

    def _damaged(self, notice: str) -> str:
        words = notice.split()
        return " ".join(
            word for word in words if len(words) < 10 or self.chance.random() > 0.1
        )

    def _in_context(self, text: str, may_reserve: bool) -> str:
        choice = self.chance.choice
        header = (
            f"Copyright (c) {self.chance.randint(1990, 2030)} {self._made_up_word()}."
        )
        prefixes = [
            "",
            "",
            "",
            header,
            f"{header} All rights reserved." if may_reserve else header,
        ]
        before, after = (choice([choice(self.prose), "", ""]) for _ in range(2))
        return " ".join([before, choice(prefixes), text, after])
