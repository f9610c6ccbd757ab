"""Rule-based PII matching, candidate span generation and feature extraction for the classifier.

Every pattern matches within a single line and runs in linear time, even on adversarial input.
"""

from __future__ import annotations

import ipaddress
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import regex

BASE_KINDS = ["email", "ip", "card", "phone"]


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


# Matches that pass validation are always treated as PII. (*SKIP) and the lookbehind only prevent
# a failed match from being retried within the same run of characters.
_BASE_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_AT_PATTERN = r"(?: ?@ ?| ?[\[({<]at[\])}>] ?| at )"
_DOT_PATTERN = r"(?:\.| ?[\[({<]dot[\])}>] ?| dot )"

# High-recall candidate patterns. The span is the last capture group, if any. Spans may overlap.
_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern, re.IGNORECASE))
    for kind, pattern in [
        (
            "mailbox",
            rf"(?<![\w.+-])[\w.+-]{{1,64}}+{_AT_PATTERN}[\w-]++(?:{_DOT_PATTERN}[\w-]++){{1,6}}",
        ),
        ("network", r"(?<![\w:])[0-9a-f]{1,4}(?::[0-9a-f]{0,4}){2,7}(?![\w:])"),
        ("telephone", r"(?<![\w+])\(?[0-9]{2,5}\)?(?:[ ./-]?[0-9]){5,10}(?![0-9])"),
        (
            "telephone",
            r"(?<![\w+])(?:\+[0-9]{1,3} ?)?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}\b",
        ),
        ("account", r"(?<![0-9])[0-9]{13,19}(?![0-9])"),
        ("account", r"(?<![0-9])(?=([0-9]{4}(?:[ ._-]?[0-9]{4}){3})(?![0-9]))"),
        ("iban", r"\b(?-i:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)\b"),
        ("ssn", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"),
        ("birthdate", r"(?<![0-9])[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4}(?![0-9])"),
        ("secret", r"(?<![\w+/-])(?=[a-z_+/-]*+[0-9])[a-z0-9_+/-]{20,}+={0,2}"),
        ("secret", r"""[=:] ?["']?([^\s"',;]{6,}+)"""),
    ]
]
MODEL_KINDS = list(dict.fromkeys(kind for kind, _ in _CANDIDATE_PATTERNS))

# A line that fails this prefilter cannot match any of the patterns above.
PREFILTER_PATTERN = r"(?i)[0-9@=:]|[\[({<](?:at|dot)[\])}>]| dot | at [^ .\n]+\.[^ \n]"
_PREFILTER_REGEX = re.compile(PREFILTER_PATTERN)

# Keyword prefixes that indicate each PII kind, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "mailbox": "mail e-mail email contact write reach kontakt courriel correo",
    "network": "ip address host client mac device adresse",
    "telephone": "phone tel call mobile cell fax handy téléphone portable móvil",
    "account": "card visa mastercard credit debit kreditkarte carte tarjeta",
    "iban": "iban account bank konto compte cuenta",
    "ssn": "ssn social taxpayer",
    "birthdate": "born birth dob geboren geburtsdatum naissance nacimiento",
    "secret": "token key apikey secret password passwd pwd bearer auth passwort contraseña",
}
# Keyword prefixes that indicate a non-PII number or code.
NON_PII_KEYWORDS = (
    "order invoice tracking serial part sku isbn issn doi version build commit revision sha md5 "
    "checksum hash uuid ticket ref price total population published updated time bestellung "
    "rechnung commande facture pedido factura"
)
_CONTEXT_CHARS = 40


def find_base_spans(text: str) -> list[Span]:
    """Return each base pattern's valid leftmost matches. Invalid matches are not retried."""
    return [
        Span(kind, offset + match.start(), offset + match.end())
        for offset, line in _iter_candidate_lines(text)
        for kind, pattern in _BASE_PATTERNS.items()
        for match in pattern.finditer(line)
        if passes_validation(kind, match[0])
    ]


def find_candidate_spans(text: str) -> list[Span]:
    """Return the deduplicated spans matched by the candidate patterns."""
    spans = (
        Span(kind, *(offset + position for position in match.span(pattern.groups)))
        for offset, line in _iter_candidate_lines(text)
        for kind, pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(line)
    )
    return list(dict.fromkeys(spans))


def passes_validation(kind: str, value: str) -> bool:
    """Return whether `value` passes the checksum, range or length check for its kind."""
    digits = re.sub("[^0-9]", "", value)
    match kind:
        case "ip":
            return all(
                int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split(".")
            )
        case "card" | "account":
            return 13 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
        case "phone" | "telephone":
            return 9 <= len(digits) <= 15
        case "iban":
            return iban_remainder(value) == 1
        case "ssn":
            area = int(digits[:3])
            group = int(digits[3:5])
            serial = int(digits[5:])
            return 0 < area < 900 and area != 666 and group > 0 and serial > 0
        case "network":
            return _is_ipv6(value) or bool(re.fullmatch(r"\w\w(:\w\w){5}", value))
        case "mailbox":
            return bool(re.search(r"(?i)(@|[\[({<]at|\bdot\b).*\b[a-z]{2,6}$", value))
    return True


def luhn_sum(digits: str) -> int:
    weighted_digits = (int(digit) << i % 2 for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted_digits)


def iban_remainder(value: str) -> int:
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def features(text: str, span: Span) -> list[float]:
    """Extract numeric features from a candidate's format and surrounding context."""
    value = text[span.start : span.end]
    left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
    right_context = text[span.end : span.end + _CONTEXT_CHARS]
    token_lengths = [len(token) for token in re.findall(r"[^\W_]+", value)] or [0]
    char_freqs = [count / len(value) for count in Counter(value).values()]
    pii_distance = _keyword_distance(left_context, CONTEXT_KEYWORDS[span.kind])
    non_pii_distance = _keyword_distance(left_context, NON_PII_KEYWORDS)
    return [
        *(span.kind == kind for kind in MODEL_KINDS),
        passes_validation(span.kind, value),
        len(value),
        *(
            sum(map(check, value)) / len(value)
            for check in (str.isdigit, str.isupper, str.islower)
        ),
        *map(value.count, " .-/_(@+"),
        len(token_lengths),
        token_lengths[0],
        token_lengths[-1],
        value.startswith("0"),
        bool(re.fullmatch("[0-9a-fA-F-]+", value)),
        -sum(freq * math.log2(freq) for freq in char_freqs),
        pii_distance,
        non_pii_distance,
        pii_distance < non_pii_distance,
        left_context.endswith(("'", '"')),
        left_context.rstrip("'\" ").endswith(("=", ":")),
        bool(re.search(r"\w[./-]?\Z", left_context[-2:])),
        bool(re.search(r"[0-9] \Z", left_context[-2:])),
        bool(re.match(r"[./-]?\w", right_context)),
        bool(re.match(" [0-9]", right_context)),
    ]


def _keyword_distance(context: str, keywords: str) -> int:
    pattern = rf"(?<![^\W_])(?:{keywords.replace(' ', '|')})"
    return min(
        (len(context) - match.end() for match in re.finditer(pattern, context)),
        default=_CONTEXT_CHARS,
    )


def _is_ipv6(value: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(value))
    except ValueError:
        return False


def _iter_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    offset = 0
    for line in text.split("\n"):
        if _PREFILTER_REGEX.search(line):
            yield offset, line
        offset += len(line) + 1
