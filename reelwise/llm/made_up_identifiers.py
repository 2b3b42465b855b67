"""Synthetic PII and hard negatives, for training the span model without real personal data."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

from reelwise.llm.kernels.identifiers import Span

# Templates per entity type. « and » delimit the entity; {d4} is four digits, {h8} eight
# hexadecimal digits, {x8} alphanumerics, {a8} letters, {o} an octet, {w} a word, {n} a name and
# {c} a keyword that may precede a secret.
ENTITY_TEMPLATES = {
    "mailbox": [
        "«{w}@{w}.{w}»",
        "«{w}.{w}@{w}.{w}.{w}»",
        "«{n}_{d2}@{x5}.{w}»",
        "«{w}.{d2}@{x5}.{w}.{w}»",
        "«{w} [at] {w} [dot] {w}»",
        "«{w}.{w}(at){w}.{w}»",
        "«{w} at {w} dot {w}»",
        "«{w}.{w} [at] {w} [dot] {w}»",
        "«{w} (at) {w} (dot) {w}»",
        "«{w} @ {w}.{w}»",
    ],
    "telephone": [
        "«+{d1} ({d3}) {d3}-{d4}»",
        "«+{d2} {d2} {d4} {d4}»",
        "«+{d11}»",
        "«({d3}) {d3}-{d4}»",
        "«{d3}-{d3}-{d4}»",
        "«{d3}.{d3}.{d4}»",
        "call «{d3} {d3} {d4}»",
        "phone: «{d10}»",
        "tel «{d4} {d7}»",
    ],
    "account": [
        "«{d16}»",
        "«{d15}»",
        "«{d4} {d4} {d4} {d4}»",
        "«{d4}-{d4}-{d4}-{d4}»",
        "«{d4} {d6} {d5}»",
        "account «{d10}»",
        "«DE{d2} {d4} {d4} {d4} {d4} {d2}»",
        "IBAN «FR{d25}»",
    ],
    "host": [
        "«{o}.{o}.{o}.{o}»",
        "«{o}.{o}.{o}.{o}»:{d4}",
        "«{d4}:{h3}::{h4}:{h4}»",
        "«{h4}:{h4}:{h4}:{d4}:{h4}:{h4}:{h4}:{h4}»",
        "«{h2}:{h2}:{h2}:{h2}:{h2}:{h2}»",
    ],
    "ssn": ["«{d3}-{d2}-{d4}»", "SSN «{d3} {d2} {d4}»", "SSN: «{d9}»"],
    "secret": [
        'token = "«{h40}»"',
        "token: «{x32}»",
        "api_key=«{x32}»",
        "key = '«{h32}»'",
        "«ghp_{x36}»",
        "«sk-{x48}»",
        "secret: «{h64}»",
        "Bearer «{x40}»",
        "password: «{x10}»",
        "password=«{w}»",
        "api_key=«{a32}»",
        "token: «{a24}»",
        "Bearer «{a40}»",
        'secret = "«{a20}»"',
        "key=«{a10}»",
        "token: «{a12}»",
    ],
    "person": [
        "Mr. «{n}»",
        "Mrs «{n} {n}»",
        "Ms. «{n} {n}»",
        "Dr. «{n} {n}»",
        "Dr «{n}»",
        "Prof. «{n}»",
        "my name is «{n} {n}»",
        "name is «{n}»",
    ],
}
NEGATIVE_TEMPLATES = [
    "{d1}",
    "{d2}",
    "{d3}",
    "{d4}",
    "{d5}",
    "{d7}",
    "{d9}",
    "{d10}",
    "{d13}",
    "{d24}",
    "Version {d1}.{d1}.",
    "{w}-{w} {d1}.{d1}.",
    "v{d1}.{d2}.{d1}",
    "{d1}.{d2}.{o}",
    "{d1}.{d6}",
    "{d4}-{d2}-{d2}",
    "{d2}/{d2}/{d4}",
    "{d2}.{d2}.{d4}",
    "{d2}:{d2}:{d2}",
    "{d4}-{d4}",
    "({d4})",
    "${d1},{d3},{d3}.{d2}",
    "{d2}%",
    "{d2} {d3} {d1} {d4} {d2}",
    "ISBN {d3}-{d1}-{d3}-{d5}-{d1}",
    "9{d2}.{o}.8{d2}.{o}",
    "commit {h40}",
    "sha {h64}",
    "{h32}",
    "{h8}-{h4}-{h4}-{h4}-{h12}",
    "the dot {w}",
    "at {d1} {w}",
    "the password is {w}",
    "a password {w}",
    "its name is {w}",
    "{d4}.{d1}.{d2}.{d1}",
    "{d2}.{d1}.{d5}.{o}",
    "{d24}.{d1}",
    "{x5}",
    "{x9}",
    "@{w}",
    "{d6} {d6} {d5} {d6} {d6}",
    "{d5} {d5} {d6} {d3} {d7} {d5}",
    "the {c} {w}",
    "{w} {c} {w}",
    "{c} {n}",
    "{w} {c}. {n}",
    "{c}. {n} {w}",
    "{c}, {w}",
]

_PLACEHOLDER_RE = re.compile(r"\{([a-z])(\d*)\}")
_ALPHABETS = {
    "d": string.digits,
    "h": "0123456789abcdef",
    "x": string.ascii_letters + string.digits * 3,
    "a": string.ascii_letters,
}
_SEPARATORS = [" "] * 10 + [
    ", ",
    ". ",
    ".\n",
    ": ",
    "; ",
    " - ",
    " | ",
    "! ",
    "!! ",
    "** ",
    " (",
    ") ",
]


def generate_annotated_examples(
    count: int, seed: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield short texts mixing filler words with two entities or negatives, plus the entity spans."""
    rng = random.Random(seed)
    templates = [
        (entity_type, template)
        for entity_type, variants in ENTITY_TEMPLATES.items()
        for template in variants
    ]
    templates += [("", template) for template in NEGATIVE_TEMPLATES]
    for _ in range(count):
        fillers = [
            ("", rng.choice(["{w}", "{w}", "{w}", "{n}"]))
            for _ in range(rng.randrange(7))
        ]
        items = rng.choices(templates, k=2) + fillers
        rng.shuffle(items)
        text, spans = "", []
        for entity_type, template in items:
            rendered = _PLACEHOLDER_RE.sub(
                lambda match: _fill_placeholder(match[1], int(match[2] or 0), rng),
                template,
            )
            if entity_type:
                spans.append(
                    (
                        entity_type,
                        len(text) + rendered.index("«"),
                        len(text) + rendered.index("»") - 1,
                    )
                )
            text += re.sub("[«»]", "", rendered) + rng.choice(_SEPARATORS)
        yield text, spans


def _fill_placeholder(placeholder: str, length: int, rng: random.Random) -> str:
    if placeholder == "o":
        return str(rng.randrange(256))
    if placeholder == "c":
        return rng.choice(["token", "key", "secret", "bearer"])
    if placeholder in _ALPHABETS:
        return "".join(rng.choices(_ALPHABETS[placeholder], k=length))
    word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
    return word.title() if placeholder == "n" else word
