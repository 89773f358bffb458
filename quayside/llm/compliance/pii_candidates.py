"""Generate candidate PII spans and extract format and context features for each."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.sql_text import quoted
from quayside.llm.expressions import (
    fixed_width_substring_sql,
    to_fixed_width_sql,
    let,
    prefix_scan_sql,
)

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")

CONTEXT_CHARS = 32

_DIGITS_SQL = "regexp_replace(value, '[^0-9]', '')"
_LUHN_TERM = "int(substring(if(place % 2 = 0, translate(digits, '123456789', '246813579'), digits), -place, 1))"
_PASSES_LUHN = let(
    f"length(digits) BETWEEN 13 AND 19"
    f" AND aggregate(sequence(1, length(digits)), 0, (total, place) -> total + {_LUHN_TERM}) % 10 = 0",
    digits=_DIGITS_SQL,
)
_PASSES_MOD_97 = let(
    "plain RLIKE '^[A-Z]{2}[0-9A-Z]{13,32}$' AND aggregate(split(substring(plain, 5) || left(plain, 4), ''), 0,"
    " (rest, symbol) -> (rest * if(symbol > '9', 100, 10) + int(conv(symbol, 36, 10))) % 97) = 1",
    plain="replace(value, ' ')",
)
_IPV4_OCTET_PATTERN = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidate spans of one ``kind`` from the leftmost non-overlapping matches of ``pattern``.

    ``needs`` is a cheaper prefilter regex that every match must contain. ``proof`` is an optional SQL
    validation predicate: when set, only values that satisfy it are emitted, and they are marked as certain PII.
    """

    kind: str
    needs: str
    pattern: str
    proof: str | None = None


# Quantifiers are possessive and matches are anchored to the start of a run, so long runs match in linear time.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        "ip",
        r"\.[0-9]++\.",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        f"forall(split(value, '[.]'), part -> part RLIKE '^{_IPV4_OCTET_PATTERN}$')",
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        "[0-9](?:[ -]?[0-9])++",
        f"length({_DIGITS_SQL}) >= 14 AND {_PASSES_LUHN}",
    ),
    CandidateGenerator(
        "phone",
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({_DIGITS_SQL}) BETWEEN 10 AND 15",
    ),
    CandidateGenerator(
        "email",
        r"\.[A-Za-z]|[ (\[](?i:dot)[ )\]]",
        r"(?i)(?<![\w.+-])[\w.+-]{1,64}+(?: ?[(\[]at[)\]] ?| at | @ )[\w-]{1,63}+"
        r"(?:(?: ?[(\[]dot[)\]] ?| dot |\.)[a-z][\w-]{1,62}+){1,4}+",
    ),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        r"(?<!\w)(?:[0-9]{13,19}|[0-9]{4}([ .-])(?:[0-9]{6}\1[0-9]{5}|[0-9]{4}\1[0-9]{4}\1[0-9]{4}))(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![\w.])(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{1,5}\)?(?:[ ./-]?[0-9]{2,5}){2,4}(?!\w)",
    ),
    CandidateGenerator(
        "national_id",
        "[0-9]",
        r"(?<![\w-])[0-9]{3}(?:([ -]?)[0-9]{2}\1[0-9]{4}|(?:\.[0-9]{3}){2}-[0-9]{2})(?![\w-])",
    ),
    CandidateGenerator(
        "iban",
        "[0-9]",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "secret", "[=:]", r"""(?<=[=:]|[=:][ "']|[=:] ["'])[\w+/!@#$%^&*-]{6,256}+"""
    ),
    CandidateGenerator(
        "secret",
        "[0-9]|[A-Z]{16}",
        r"(?<![\w-])(?=[a-zA-Z_-]{0,255}[0-9]|[A-Z]{16})[\w-]{20,256}+(?![\w-])",
    ),
)

# Context keywords that indicate each PII kind, and keywords that indicate a non-PII value.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|contact|write|reach|courriel|correo",
    "ip": "ip|ipv6|address|host|client|login|connect",
    "card": "card|visa|master|amex|karte|carte|tarjeta|cart.o",
    "phone": "phone|tel|call|mobil|cell|fax|whatsapp|handy|m.vil|portable",
    "national_id": "ssn|social security|cpf|taxpayer|national id",
    "iban": "iban|account|bank|konto|compte|cuenta|transfer",
    "secret": r"pass(?:w|phrase|\W)|pwd|secret|token|key|bearer|credential|senha|contrase.a|passe\W",
}
_NON_PII_KEYWORDS = "order|invoice|isbn|serial|sku|ref|track|version|commit|sha|md5|checksum|uuid|total|price|date|page|mac"
_HAS_CONTEXT_KEYWORD = " ".join(
    f"WHEN '{kind}' THEN before RLIKE {quoted(f'(?<![a-z])({keywords})')}"
    for kind, keywords in _CONTEXT_KEYWORDS.items()
)

# SQL expressions over a candidate's ``kind`` and ``value``, and the lowercased context ``before`` and ``after`` it.
FEATURES = {
    **{f"is_{kind}": f"kind = '{kind}'" for kind in PII_KINDS},
    "length": "length(value)",
    "digits": f"length({_DIGITS_SQL})",
    "capitals": "regexp_count(value, '[A-Z]')",
    "small_letters": "regexp_count(value, '[a-z]')",
    "spaces": "regexp_count(value, ' ')",
    "dots": "regexp_count(value, '[.]')",
    "hyphens": "regexp_count(value, '[_-]')",
    "colons": "regexp_count(value, ':')",
    "switches": "regexp_count(value, '[0-9][A-Za-z]|[a-z][A-Z]')",
    "first_digits": "length(regexp_extract(value, '[0-9]+', 0))",
    "last_digits": "length(regexp_extract(value, '[0-9]*$', 0))",
    "dialled": "value RLIKE '^[0(+]'",
    "hexadecimal": "value RLIKE '^[0-9a-f-]+$'",
    "dated": "value RLIKE '^(19|20)[0-9]{2}[^0-9]|[^0-9](19|20)[0-9]{2}$'",
    "key_prefix": "value RLIKE '^(AKIA|AIza|gh[pos]_|[sp]k[-_]|xox[bp]-|eyJ)'",
    "disguised": r"value RLIKE '(?i)[(\\[]at[)\\]]| @ |\\Wdot\\W'",
    "passes_luhn": _PASSES_LUHN,
    "passes_mod_97": _PASSES_MOD_97,
    "has_cue": f"CASE kind {_HAS_CONTEXT_KEYWORD} END",
    "has_other_cue": f"before RLIKE '(?<![a-z])(?:{_NON_PII_KEYWORDS})'",
    "assigned": "before RLIKE '[=:][^a-z0-9]*$'",
    "within_number": "before RLIKE '[0-9][.,:/-]$' OR after RLIKE '^[.,:/-][0-9]'",
    "is_amount": r"before RLIKE '[$€£] ?$' OR after RLIKE '^ ?([$€£%]|(usd|eur|km|kg|people|bytes)\\b)'",
}


def with_candidates(df: DataFrame) -> DataFrame:
    """Add a ``candidates`` column of possibly overlapping spans found in ``text``.

    Each has ``start`` and ``end`` (in code points), ``kind`` and a ``features`` array, which is null for certain matches.
    """
    candidates_df = df.withColumn(
        "candidates",
        F.concat(
            *(
                F.expr(_candidate_spans_sql(generator))
                for generator in CANDIDATE_GENERATORS
            )
        ),
    )
    features_sql = let(
        f"array({', '.join(f'double({feature})' for feature in FEATURES.values())})",
        kind="span.kind",
        value="span.value",
        before=f"lower({fixed_width_substring_sql('wide', f'greatest(span.start - {CONTEXT_CHARS}, 0)', 'span.start')})",
        after=f"lower({fixed_width_substring_sql('wide', 'span.end', f'span.end + {CONTEXT_CHARS}')})",
    )
    span_sql = f"struct(span.start, span.end, span.kind, if(span.certain, NULL, {features_sql}) AS features)"
    fixed_width_sql = f"if(exists(found, span -> NOT span.certain), {to_fixed_width_sql('text')}, NULL)"
    featurized_sql = let(
        f"transform(found, span -> {span_sql})",
        found="candidates",
        wide=fixed_width_sql,
    )
    return candidates_df.withColumn("candidates", F.expr(featurized_sql))


def _candidate_spans_sql(generator: CandidateGenerator) -> str:
    """Return SQL for a generator's spans. Spark omits match offsets, so they come from a prefix sum of match and gap lengths."""
    pattern = quoted(generator.pattern)
    span_sql = (
        f"struct(ends[place + 1] - length(value) AS start, ends[place + 1] AS end, '{generator.kind}' AS kind,"
        f" value AS value, {generator.proof or 'false'} AS certain)"
    )
    spans_sql = let(
        f"transform(matches, (value, place) -> {span_sql})",
        matches=f"regexp_extract_all(text, {pattern}, 0)",
        gaps=f"if(size(matches) > 0, split(text, {pattern}), NULL)",
        ends=prefix_scan_sql(
            "transform(matches, (value, place) -> length(gaps[place]) + length(value))",
            "{} + {}",
        ),
    )
    spans_sql = (
        f"filter({spans_sql}, span -> span.certain)" if generator.proof else spans_sql
    )
    return f"if(text RLIKE {quoted(generator.needs)}, {spans_sql}, array())"
