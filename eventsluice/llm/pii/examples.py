"""Synthetic training data for the default model, since corpora rarely come with PII labels.

All words, names, numbers and secrets are randomly generated. The texts contain PII introduced by cue words
and mentioned repeatedly, mixed with hard negatives: place names, all-caps text, years, versions and checksums.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

from eventsluice.llm.pii.graph import CUES
from eventsluice.llm.pii.patterns import Span, luhn_sum

# (prefix, value, suffix, kind), where kind is None if the value is not PII.
_Fragment = tuple[str, str, str, str | None]


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``count`` synthetic texts with their PII spans."""
    generator = _ExampleGenerator(seed)
    for _ in range(count):
        text, spans = "", []
        for prefix, value, suffix, kind in generator.fragments():
            text += generator.prose() + prefix
            if kind:
                spans.append((kind, len(text), len(text) + len(value)))
            text += value + suffix + generator.choice([" ", " ", ", ", ". ", "\n"])
        yield text, spans


class _ExampleGenerator(random.Random):
    def fragments(self) -> list[_Fragment]:
        factories = [
            self.person,
            self.person,
            self.secret,
            self.phone,
            self.card,
            self.addresses,
            self.place,
            self.noise,
        ]
        fragments = [
            fragment for factory in self.sample(factories, 3) for fragment in factory()
        ]
        return self.sample(fragments, len(fragments))

    def prose(self) -> str:
        prefix = self.choice(
            [
                "",
                f"{self.word()}. {self.word().title()} ",
                f"{self.word()}\n{self.word().title()} ",
            ]
        )
        suffix = self.choice(
            [" ", " ", " ", " is ", ", ", ". ", ": ", "\n", " - ", "; ", " * "]
        )
        return (
            prefix + " ".join(self.word() for _ in range(self.randint(2, 5))) + suffix
        )

    def gap(self) -> str:
        return self.choice([" ", " ", " ", "-", ". ", ", ", " | ", ": ", "! "])

    def word(self, shortest: int = 1) -> str:
        """Generate a random word. Also used for names, so that word length does not leak the label."""
        letters = (
            self.choice("aeiou" if i % 2 else "bcdfghlmnprstv")
            for i in range(self.randint(shortest, 17))
        )
        return "".join(letters)[: self.choice([3, 4, 7, 17])]

    def digits(self, count: int) -> str:
        return "".join(self.choices(string.digits, k=count))

    def code(self) -> str:
        alphabet = self.choice(
            [string.hexdigits[:16], string.ascii_letters + string.digits]
        )
        return (
            "".join(self.choices(alphabet, k=self.randint(6, 40)))
            + self.choice("abcdef")
            + self.digits(1)
        )

    def cue(self, group: str) -> str:
        return self.choice([str.lower, str.title])(self.choice(CUES[group]))

    def person(self) -> list[_Fragment]:
        names = [self.word(shortest=3).title() for _ in range(self.randint(1, 2))]
        cue_prefixes = [
            self.cue("title").title() + self.choice([" ", ". "]),
            self.cue("greeting") + self.choice([" ", ", "]),
            self.cue("name") + self.choice([": ", " is ", " was "]),
        ]
        repeat_mentions = self.choices(
            [*names, " ".join(names), names[-1].upper()], k=self.choice([0, 1, 2, 3, 8])
        )
        return [
            (self.choice(cue_prefixes), " ".join(names), "", "name"),
            *(("", name, "", "name") for name in repeat_mentions),
        ]

    def secret(self) -> list[_Fragment]:
        value = self.choice([self.code(), self.code(), self.word() * 2])
        quote = self.choice(["", '"', "'"])
        assignment = (
            self.cue("secret") + self.choice(["=", " = ", ": "]) + quote,
            value,
            quote,
            "secret",
        )
        return [
            assignment,
            *[("", value, "", "secret")]
            * (0 if value.isalpha() else self.randint(0, 2)),
        ]

    def phone(self) -> list[_Fragment]:
        area_code = self.digits(3)
        local_number = f"{self.digits(3)}-{self.digits(4)}"
        cued_mention = (
            self.cue("phone") + self.choice([" ", ": "]),
            self.choice([local_number, f"{area_code}-{local_number}"]),
            "",
            "phone",
        )
        first_mention = self.choice(
            [
                cued_mention,
                (
                    "",
                    f"+{self.randint(1, 99)} ({area_code}) {local_number}",
                    "",
                    "phone",
                ),
            ]
        )
        return [first_mention, *[("", local_number, "", "phone")] * self.randint(0, 2)]

    def card(self) -> list[_Fragment]:
        number = self.digits(15)
        number += str(-luhn_sum(number + "0") % 10)
        formatted = self.choice(["", " ", "-"]).join(
            number[start : start + 4] for start in range(0, 16, 4)
        )
        return [
            ("", formatted, "", "card"),
            *[("ending in ", number[-4:], "", "card")] * self.randint(0, 1),
        ]

    def addresses(self) -> list[_Fragment]:
        local_part = self.choice(
            [self.word(), self.word().title(), self.code()]
        ) + self.choice(["", "." + self.digits(2)])
        ip = ".".join(str(self.randint(0, 255)) for _ in range(4))
        return [
            (
                "",
                f"{local_part}@{self.word()}{self.digits(1)}.example.org",
                "",
                "email",
            ),
            ("", ip, "", "ip"),
        ]

    def place(self) -> list[_Fragment]:
        name = self.gap().join(self.word().title() for _ in range(self.randint(1, 2)))
        return [
            ("", self.gap().join([name] * self.choice([1, 1, 1, 6])), "", None)
            for _ in range(self.randint(1, 5))
        ]

    def noise(self) -> list[_Fragment]:
        hard_negatives = [
            self.gap().join(self.word().upper() for _ in range(self.randint(1, 6))),
            self.digits(self.randint(1, 11)),
            f"{self.digits(3)}-{self.digits(4)}",
            f"{self.randint(1900, 2030)}-{self.digits(2)}-{self.digits(2)}",
            f"Version {self.digits(1)}.{self.digits(1)}",
            f"{self.word()}{self.choice([' ', '=', ': '])}{self.code()}",
            f"{self.cue(self.choice(list(CUES)))} {self.word()} {self.word().title()}",
            f"{self.cue(self.choice(['greeting', 'name', 'secret', 'phone']))}. {self.word().title()}",
            f"{self.cue(self.choice(['name', 'secret', 'phone', 'copula']))} {self.word().title()}",
        ]
        return [
            ("", value, "", None)
            for value in self.sample(hard_negatives, 5)
            for _ in range(self.randint(1, 2))
        ]
