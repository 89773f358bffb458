"""Synthetic sentences with and without PII, used as training data when no annotated corpus is available.

In a value format, ``#`` is a placeholder for a digit, ``?`` for a lowercase letter, ``^`` for an uppercase
letter, ``%`` for a hexadecimal digit, ``&`` for an uppercase letter or digit, and ``~`` for any letter or digit.
"""

from __future__ import annotations

import string
from random import Random

_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "&": string.ascii_uppercase * 2 + string.digits,
    "~": string.ascii_letters + string.digits,
}

# Formats that are PII regardless of context.
_UNAMBIGUOUS_FORMATS = {
    "email": (
        "????? [at] ?????? [dot] com",
        "???.????(at)?????.org",
        "?????## at ???? dot net",
        "???? @ ??????.de",
    ),
    "ip": (
        "2001:db8:%%%%:%%%:%%%%:%%%%:%%%:%%%%",
        "fe80::%%%%:%%%:%%%%:%%%%",
        "2a0#:%%%%:%%::%%",
        "2001:db8::%%",
    ),
    "card": (
        "4###.####.####.####",
        "5### #### #### ####",
        "37##-######-#####",
        "4############",
        "4###############",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "(##) 9####-####",
        "0# ## ## ## ##",
        "0### ### ####",
        "0##/#######",
        "+1 (###) ###-####",
        "+## ## #### ####",
        "+## ### ###",
        "+###########",
    ),
    "national_id": ("###-##-####", "###.###.###-##"),
    "iban": (
        "DE00 #### #### #### #### ##",
        "GB00^^^^" + "#" * 14,
        "FR00" + "#" * 23,
        "NL00 ^^^^ #### #### ##",
    ),
    "secret": (
        "AKIA" + "&" * 16,
        "ghp_" + "~" * 36,
        "sk-" + "~" * 32,
        "AIza" + "~" * 35,
        "xoxb-########-" + "~" * 24,
    ),
}

# Formats that are PII only when preceded by a context keyword.
_AMBIGUOUS_FORMATS = {
    "email": ("???? at ??????.com", "??????.??? at ????.org"),
    "phone": ("##########", "### ### ###", "####-####", "### ### ####"),
    "national_id": ("#########", "### ## ####"),
    "secret": (
        "%" * 18,
        "%" * 24,
        "%" * 32,
        "%" * 40,
        "%" * 64,
        "~" * 10,
        "~" * 22,
        "??????#",
        "^????##!",
        "????????",
    ),
}

_PII_CONTEXTS = {
    "email": (
        "email {}",
        "contact: {}",
        "write to {}",
        "you can reach {}",
        "correo {}",
    ),
    "ip": ("IP {}", "client address {}", "login from {}", "host={}"),
    "card": ("card {}", "Visa: {}", "paid by credit card no. {}", "tarjeta {}"),
    "phone": (
        "phone: {}",
        "call me on {}",
        "Tel. {}",
        "mobile {}",
        "fax {}",
        "Telefon {}",
    ),
    "national_id": ("SSN {}", "social security number: {}", "CPF {}"),
    "iban": ("IBAN {}", "account: {}", "transfer to {}"),
    "secret": (
        "password={}",
        'token = "{}"',
        "api_key: {}",
        "secret='{}'",
        "Passwort: {}",
        '"pwd": "{}"',
        "key = {}",
    ),
}

# Hard negatives: non-PII formats that resemble PII, and the contexts they appear in.
_HARD_NEGATIVE_FORMATS = (
    "20##-0#-1#",
    "1#/0#/19##",
    "0#.1#.20##",
    "19##-20##",
    "1#:##:##",
    "20##-0#-2# 1#:##",
    "%%:%%:%%:%%:%%:%%",
    "#####",
    "######",
    "#######",
    "########",
    "###.##",
    "##.####",
    "#.##.###",
    "# ### ###",
    "##.###.###",
    "###-###",
    "978-#-###-#####-#",
    "1#.1##.##.1##",
    "1##.1##.1##.##",
    "3##.###.###.###",
    "#.##.#.1##",
    "## ## ## ##",
    "#####-####",
    "1###############",
    "9### #### #### ####",
    "^^##########",
    "^^##&&&&&&&&&&&&",
    "^" * 21,
    "^" * 26,
    "std::???",
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "?????-????-???????-20##-??",
    "????_??????_????????_v#",
    "???????",
    "^?????",
)
_NON_PII_CONTEXTS = (
    "order {}",
    "invoice no. {}",
    "ISBN {}",
    "serial: {}",
    "ref {}",
    "tracking {}",
    "version {}",
    "commit {}",
    "sha256={}",
    'checksum = "{}"',
    "uuid: {}",
    "total $ {}",
    "{} EUR",
    "{} people",
    "date: {}",
    "pages {}",
    "name={}",
    'mode = "{}"',
    "note: {}",
    '"colour": "{}"',
    "they said: {}",
)


def generate_synthetic_examples(count: int, seed: int = 0) -> list[dict]:
    """Generate rows of ``text`` and labeled PII ``spans``, each with ``kind``, ``start`` and ``end``."""
    rng = Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def _generate_example(rng: Random) -> dict:
    kind = rng.choice([*_UNAMBIGUOUS_FORMATS, "phone", "secret", "secret"])
    context = "{}"
    if is_pii := rng.random() < 0.5:
        value_format = rng.choice(
            _UNAMBIGUOUS_FORMATS[kind] + _AMBIGUOUS_FORMATS.get(kind, ())
        )
        if value_format not in _UNAMBIGUOUS_FORMATS[kind] or rng.random() < 0.4:
            context = rng.choice(_PII_CONTEXTS[kind])
        value = _with_check_digits(kind, _fill_placeholders(value_format, rng))
    else:
        value = _fill_placeholders(
            rng.choice(
                _AMBIGUOUS_FORMATS.get(kind, _HARD_NEGATIVE_FORMATS)
                if rng.random() < 0.4
                else _HARD_NEGATIVE_FORMATS
            ),
            rng,
        )
        if rng.random() < 0.6:
            context = rng.choice(_NON_PII_CONTEXTS)
    prefix, suffix = context.split("{}")
    before = " ".join([*_words(rng), prefix])
    after = " ".join([suffix, *_words(rng)])
    span = {"kind": kind, "start": len(before), "end": len(before + value)}
    return {"text": before + value + after, "spans": [span] if is_pii else []}


def _fill_placeholders(value_format: str, rng: Random) -> str:
    return "".join(
        rng.choice(_PLACEHOLDER_ALPHABETS.get(char, char)) for char in value_format
    )


def _words(rng: Random) -> list[str]:
    return [
        _fill_placeholders("?" * rng.randint(2, 8), rng)
        for _ in range(rng.randint(0, 3))
    ]


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        payload = [int(char) for char in reversed(value[:-1]) if char.isdigit()]
        luhn_sum = sum(
            sum(divmod(digit * (2 - i % 2), 10)) for i, digit in enumerate(payload)
        )
        return value[:-1] + str(-luhn_sum % 10)
    if kind == "iban":
        numeric_iban = "".join(
            str(int(char, 36)) for char in (value[4:] + value[:4]).replace(" ", "")
        )
        return f"{value[:2]}{98 - int(numeric_iban) % 97:02}{value[4:]}"
    return value
