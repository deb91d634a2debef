"""Detect and redact PII using regex matching, validation and context-based scoring.

Every step is a row-level Spark SQL expression, so there is no shuffle. The patterns use possessive
quantifiers and leading lookbehinds to keep matching time linear and stack depth constant on any input.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from voltspan.functions.columns import derive
from voltspan.llm.documents import pack_passthrough_columns, unpack_passthrough_columns
from voltspan.llm.expressions import (
    derive_once,
    let,
    extract_matches,
    quoted,
    prefix_sums,
)

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.2

_DIGITS = "regexp_replace(value, '[^0-9]', '')"


@dataclass(frozen=True)
class Recognizer:
    """A PII detection rule: matches of ``pattern`` that satisfy the SQL predicate ``validator`` on ``value``.

    The base ``score`` increases if the context contains a ``supported_by`` keyword and decreases if it contains
    a ``doubted_by`` keyword. The context extends up to ``CONTEXT_CHARS`` on each side and stops at adjacent matches.
    ``trigger`` is a cheap prefilter regex; texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    score: float
    validator: str = "true"
    supported_by: tuple[str, ...] = ()
    doubted_by: tuple[str, ...] = ()
    trigger: str = "[0-9]"


def _mod10_checksum(min_digits: int, max_digits: int, term_expr: str) -> str:
    """Build a mod-10 check summing ``term_expr``, an expression of ``digit`` and ``place`` (1-based from the right)."""
    weighted_digit = let("digit", "int(substr(digits, -place, 1))", term_expr)
    total = f"aggregate(sequence(1, length(digits)), 0, (total, place) -> total + {weighted_digit})"
    return let(
        "digits",
        _DIGITS,
        f"IF(length(digits) BETWEEN {min_digits} AND {max_digits}, {total} % 10 = 0, false)",
    )


LUHN = _mod10_checksum(
    12, 19, "IF(place % 2 = 1, digit, IF(digit < 5, 2 * digit, 2 * digit - 9))"
)
ROUTING_CHECKSUM = _mod10_checksum(9, 9, "digit * array(3, 1, 7)[place % 3]")
MOD_97 = let(
    "code",
    "replace(value, ' ')",
    """length(code) BETWEEN 15 AND 34 AND 1 = aggregate(
        transform(split(substr(code, 5) || left(code, 4), ''), sign -> int(conv(sign, 36, 10))),
        0,
        (rest, number) -> (rest * IF(number < 10, 10, 100) + number) % 97)""",
)

# Countries whose IBAN length is a multiple of four, keyed by length (ISO 13616 registry).
_FULL_GROUP_IBANS = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}


def _iban_pattern() -> str:
    """Build the IBAN regex.

    A partial final group marks the end of an IBAN. Without one, the country's exact length is needed to
    avoid consuming a trailing token such as ``EUR``.
    """
    group = r"(?:\x20?[A-Z0-9]{4})"
    fixed_length = [
        f"(?:{countries})..{group}{{{length // 4 - 1}}}"
        for length, countries in _FULL_GROUP_IBANS.items()
    ]
    any_country = rf"....{group}{{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?"
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*fixed_length, any_country])})\b"


_PHONE_WORDS = ("phone", "telephone", "tel", "mobile", "cell", "call", "fax")
_SERIAL_WORDS = ("order", "invoice", "serial", "isbn", "tracking")

# The first six meet the default threshold in any context. The rest are ambiguous and need a supporting keyword.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        supported_by=("email", "mail", "contact"),
        trigger="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.7,
        "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
        supported_by=("ip", "address", "host", "server", "client"),
        doubted_by=("version", "release", "build", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.75,
        LUHN,
        supported_by=("card", "credit", "debit", "visa", "mastercard", "payment"),
        doubted_by=_SERIAL_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.75,
        f"length({_DIGITS}) BETWEEN 9 AND 15",
        _PHONE_WORDS,
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        0.85,
        MOD_97,
        supported_by=("iban", "account", "bank", "transfer"),
    ),
    Recognizer(
        "access_key",
        r"\bAKIA[A-Z0-9]{16}\b",
        0.85,
        supported_by=("key", "access"),
        trigger="AKIA",
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.3,
        "value NOT RLIKE '^(000|666|9)|-00-|-0000'",
        supported_by=("ssn", "social security"),
    ),
    Recognizer(
        "routing_number",
        r"\b[0-9]{9}\b",
        0.2,
        ROUTING_CHECKSUM,
        ("routing", "aba"),
        _SERIAL_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+(])(?<![0-9][\x20.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        0.3,
        supported_by=_PHONE_WORDS,
        doubted_by=_SERIAL_WORDS,
    ),
    Recognizer(
        "secret",
        r"(?<=[=:][\x20\x22\x27]{0,2})[A-Za-z0-9_/+-]{12,}+",
        0.3,
        "value RLIKE '[0-9]' AND value RLIKE '[A-Za-z]'",
        supported_by=("password", "passwd", "secret", "token", "key", "apikey"),
        doubted_by=("commit", "checksum", "digest"),
        trigger="[=:]",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``spans``, an array of PII matches ``(kind, start, end, score)`` sorted by start, then recognizer order.

    Offsets are 0-based code point positions and ``end`` is exclusive. Spans of different kinds may overlap.
    Each input row produces one output row regardless of its id, and null text becomes an empty string.
    Other columns pass through, except an existing ``spans`` column.
    """
    candidates = ", ".join(
        _find_spans(recognizer, order) for order, recognizer in enumerate(recognizers)
    )
    accepted = (
        f"sort_array(filter(concat({candidates}), span -> span.score >= {min_score}))"
    )
    spans = f"transform({accepted}, span -> struct(span.kind, span.start, span.end, span.score))"
    return unpack_passthrough_columns(
        derive_once(pack_passthrough_columns(docs), spans=spans)
    )


def redact(docs_with_spans: DataFrame) -> DataFrame:
    """Replace the ``spans`` from :func:`find_personal_data` in ``text`` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, labeled with the kind of the first span.
    """
    # With starts and ends sorted independently, span i begins a new merged interval iff ends[i - 1] <= its start.
    gap_chars = "transform(sequence(reached, span.start), at -> IF(at < span.start, letters[at], ''))"
    gap_text = f"array_join({gap_chars}, '')"
    segment = (
        f"IF(span.start >= reached, {gap_text} || '[' || upper(span.kind) || ']', '')"
    )
    segments = f"transform(spans, (span, i) -> {let('reached', 'coalesce(get(ends, i - 1), 0)', segment)})"
    joined_text = f"array_join({segments} || slice(letters, element_at(ends, -1) + 1, size(letters)), '')"
    redacted = let(
        "letters", "split(text, '')", let("ends", "sort_array(spans.end)", joined_text)
    )
    return derive(docs_with_spans, text=f"IF(size(spans) = 0, text, {redacted})")


def _find_spans(recognizer: Recognizer, order: int) -> str:
    """Build the SQL expression for one recognizer's scored spans.

    Splitting on the pattern yields the text between matches, which provides both offsets and context.
    """
    context = f"lower(right(gaps[i], {CONTEXT_CHARS}) || ' ' || left(gaps[i + 1], {CONTEXT_CHARS}))"
    bonus = _context_score(recognizer.supported_by, CONTEXT_BONUS)
    penalty = _context_score(recognizer.doubted_by, CONTEXT_PENALTY)
    score = let(
        "context",
        context,
        f"double(least({recognizer.score} + {bonus} - {penalty}, 1))",
    )
    span = f"""named_struct(
        'start', ends[i] - length(value), 'order', {order}, 'end', ends[i],
        'kind', {quoted(recognizer.kind)}, 'score', IF({recognizer.validator}, {score}, NULL))"""
    ends = prefix_sums(
        "transform(proposed, (value, i) -> length(gaps[i]) + length(value))"
    )
    spans = let("ends", ends, f"transform(proposed, (value, i) -> {span})")
    spans = let("gaps", f"split(text, {quoted(recognizer.pattern)})", spans)
    spans = let(
        "proposed",
        extract_matches("text", recognizer.pattern),
        f"IF(size(proposed) = 0, array(), {spans})",
    )
    return f"IF(text RLIKE {quoted(recognizer.trigger)}, {spans}, array())"


def _context_score(keywords: Sequence[str], weight: float) -> str:
    if not keywords:
        return "0"
    pattern = f"(?<![a-z])(?:{'|'.join(keywords)})(?![a-z])"
    return f"IF(context RLIKE {quoted(pattern)}, {weight}, 0)"
