"""Synthetic training data for the default PII detector, for users without labelled data.

All values are randomly generated, not taken from real people. Each kind includes hard negatives:
non-PII values that differ from PII either in format or only in context.
"""

from __future__ import annotations

import string
from random import Random

from plateflow.llm.pii.candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    MODEL_KINDS,
    Span,
    find_base_spans,
    iban_remainder,
    luhn_sum,
)

# Format placeholders: # is a digit, % a digit from 2 to 8, ~ a hex digit, ^ an uppercase letter,
# * any letter or digit, and $ a word.
_PLACEHOLDER_CHARS = {
    "#": string.digits,
    "%": "2345678",
    "~": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}
# Formats that are PII unless the context indicates otherwise.
_UNAMBIGUOUS_FORMATS = {
    "mailbox": "$ [at] $ [dot] com|$(at)$.org|$.$ at $ dot net|$ @ $.com|$é@$.fr|$##[at]$.de",
    "network": "2001:db8::~~~~:~~~|2a0~:~~~~:~~~:~~~~:~~:~~~~:~~~~:~~~~|~~:~~:~~:~~:~~:~~",
    "telephone": "(%##) %##-####|%##-%##-####|%##.%##.####|0% ## ## ## ##|0%# #### ####|"
    "+1 (###) ###-####|+%# ### ### ####",
    "account": "4###.####.####.####|5###_####_####_####|#### #### #### ####|################|"
    "####-####-####-####|3##############",
    "iban": "DE00 #### #### #### #### ##|FR00#######################|GB00 ^^^^ #### #### #### ##",
    "ssn": "%%#-%#-###%",
    "secret": f"ghp_{'*' * 36}|sk-{'*' * 40}|AKIA^^#^^^#^^^^#^^^^",
}
# Formats that are PII only when the context indicates it.
_AMBIGUOUS_FORMATS = {
    "telephone": "%#########|0%## #######|%## ### ###|%##-####|0%#/########|%## %## ####",
    "ssn": "%%#%####%|%%# %# ###%",
    "birthdate": "19##-0%-1#|1#.0%.19##|0%/2%/19##|%/1#/200#|200#-0%-2%",
    "secret": f"{'~' * 32}|{'~' * 40}|{'~' * 64}|#{'*' * 23}|$##!|^$#$|**#*******",
}
# Formats that are never PII.
_NON_PII_FORMATS = (
    "look at $.com|$ at $.$|$ at ##.##|$@%.#.#|1#:%#:%#|%:##:##|978-%-###-#####-#|19##-20##|"
    "%## ### ###.##|%.#######|%.##.##|%##.##.%#.%##|$_$_$_$#|/usr/$/$#/$/$|$-$-$-20##-$|"
    "https://$.org/$/####|$: $$|$ = $.$()|$=$$|#### #### #### ####|^^## #### #### ####|"
    "~~~~~~~~-~~~~-4~~~-a~~~-~~~~~~~~~~~~|## ## ### ## #|202#-0%-1# 1#:%#:%#|################|"
    "17###########|0.###############|$~~##############~~$"
)
_KEYWORD_VALUE_TEMPLATES = [
    "{} {}",
    "{}: {}",
    "{} is {}",
    '{} = "{}"',
    "{}={}",
    "{} number {}",
    '"{}": "{}"',
]


def generate_labelled_sentences(
    count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate (text, PII spans) pairs. About half of the texts contain no PII."""
    rng = Random(seed)
    return [_generate_sentence(rng) for _ in range(count)]


def _generate_sentence(rng: Random) -> tuple[str, list[Span]]:
    kind = rng.choice(MODEL_KINDS)
    formats = rng.choice(
        [table for table in (_UNAMBIGUOUS_FORMATS, _AMBIGUOUS_FORMATS) if kind in table]
    )
    value = _with_checksum(kind, _fill_placeholders(rng, formats[kind]))
    keywords = rng.choice(
        [CONTEXT_KEYWORDS[kind], CONTEXT_KEYWORDS[kind], NON_PII_KEYWORDS, ""]
    )
    is_pii = keywords == CONTEXT_KEYWORDS[kind] or (
        formats is _UNAMBIGUOUS_FORMATS
        and (not keywords or kind not in ("telephone", "ssn"))
    )
    if rng.random() < 0.25:
        value = _generate_non_pii_value(rng)
        is_pii = False
        keywords = rng.choice([NON_PII_KEYWORDS, "", ""])

    template = (
        rng.choice(_KEYWORD_VALUE_TEMPLATES)
        if keywords
        else rng.choice(["{}{}", "{}{}", '{}"{}"'])
    )
    apply_case = rng.choice([str.lower, str.lower, str.title, str.upper])
    prefix, suffix = template.format(
        apply_case(rng.choice(keywords.split(" "))), "\0"
    ).split("\0")
    before = (
        "".join(f"{_generate_word(rng)} " for _ in range(rng.randrange(8))) + prefix
    )
    after = "".join(f" {_generate_word(rng)}" for _ in range(rng.randrange(6)))
    if not keywords and rng.random() < 0.3:
        # The fixed rules miss a value adjacent to another number, so only the model can detect it.
        number = _fill_placeholders(rng, "##|####|%#.##.1##.%#")
        before, suffix = rng.choice(
            [(f"{before}{number} ", suffix), (before, f" {number}")]
        )
    text = before + value + suffix + rng.choice(["", "", ".", ",", "!"]) + after
    return text, [Span(kind, len(before), len(before) + len(value))] if is_pii else []


def _generate_non_pii_value(rng: Random) -> str:
    value = _fill_placeholders(rng, _NON_PII_FORMATS)
    return (
        _generate_non_pii_value(rng)
        if Span("card", 0, len(value)) in find_base_spans(value)
        else value
    )


def _fill_placeholders(rng: Random, formats: str) -> str:
    return "".join(
        (
            _generate_word(rng)
            if char == "$"
            else rng.choice(_PLACEHOLDER_CHARS.get(char, char))
        )
        for char in rng.choice(formats.split("|"))
    )


def _generate_word(rng: Random) -> str:
    syllables = range(rng.randint(1, 3))
    return "".join(rng.choice("bdfglmnrstv") + rng.choice("aeiou") for _ in syllables)


def _with_checksum(kind: str, value: str) -> str:
    if kind == "account":
        digits = "".join(filter(str.isdigit, value))
        return f"{value[:-1]}{-luhn_sum(digits[:-1] + '0') % 10}"
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
    return value
