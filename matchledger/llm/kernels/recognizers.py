"""PII recognizers that find candidates by pattern, validate them and score them by context."""

import ipaddress
import re
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

CandidateFinder = Callable[[str], Iterable[tuple[int, int]]]

# Context window around a span, and the score boost and penalty applied for context words.
_CHARS_BEFORE, _CHARS_AFTER = 48, 24
_SUPPORT, _DOUBT = 0.35, 0.2
# Words suggesting that a nearby number is not PII.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order release serial sku tracking version".split()
)

_WORD = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"[0-9]+")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_IBAN_RUN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=((?: ?[A-Z0-9]){11,30})\b)")


def _matches(pattern: str) -> CandidateFinder:
    """Build a finder that yields the span of each match, or of its first group if it has one."""
    compiled = re.compile(pattern)
    return lambda text: (
        match.span(min(compiled.groups, 1)) for match in compiled.finditer(text)
    )


def _find_email_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Yield email address spans. Anchoring on the @ keeps the search linear for any input."""
    search_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            search_start = domain.end()
        else:
            search_start = domain.start()


def _find_embedded_card_numbers(text: str) -> Iterator[tuple[int, int]]:
    """Yield card-formatted spans within digit runs that are not themselves valid card numbers."""
    for run in _DIGIT_RUN.finditer(text):
        if len(run[0]) > 14 and not is_card_number(run[0]):
            groups = [group.span() for group in _DIGITS.finditer(text, *run.span())]
            sizes = [end - start for start, end in groups]
            for idx, (start, end) in enumerate(groups):
                if sizes[idx] >= 13:
                    yield start, end
                elif sizes[idx : idx + 4] == [4, 4, 4, 4]:
                    yield start, groups[idx + 3][1]


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Yield each match's longest valid IBAN span, as the regex can include trailing uppercase words."""
    for match in _IBAN_RUN.finditer(text):
        candidate = match[0] + match[1]
        while candidate and not is_iban(candidate):
            candidate = candidate.rpartition(" ")[0]
        yield match.start(), match.start() + len(candidate)


def _extract_digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def is_card_number(text: str) -> bool:
    """Return whether the text has 12 to 19 digits with a valid Luhn checksum."""
    digits = _extract_digits(text)
    weighted = (int(digit) << (idx & 1) for idx, digit in enumerate(reversed(digits)))
    return (
        12 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


def is_iban(text: str) -> bool:
    """Validate an IBAN's length and ISO 13616 mod-97 checksum."""
    compact = text.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_routing_number(text: str) -> bool:
    """Validate a nine-digit US ABA routing number using repeating checksum weights 3, 7, 1."""
    return (
        sum(int(d) * weight for d, weight in zip(text, (3, 7, 1) * 3, strict=True)) % 10
        == 0
    )


def is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_ipv4(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def is_ipv6(text: str) -> bool:
    try:
        return int(ipaddress.IPv6Address(text)) >> 112 >= 0x2000
    except ValueError:
        return False


def is_phone_number(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def is_random_looking(text: str) -> bool:
    return len(set(text)) >= 8 and 0 < len(_extract_digits(text)) < len(text)


@dataclass(frozen=True)
class Recognizer:
    """A detector for one kind of PII.

    `trigger` is an RE2 prefilter that must match every text with a hit; other texts are skipped.
    """

    kind: str
    trigger: str
    propose: CandidateFinder
    confirm: Callable[[str], bool]
    score: float
    supporting_words: str

    def find(self, text: str) -> Iterator["Span"]:
        for start, end in self.propose(text):
            if self.confirm(text[start:end]):
                yield Span(self.kind, start, end, self._score_at(text, start, end))

    def _score_at(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(start - _CHARS_BEFORE, 0) : start]} {text[end : end + _CHARS_AFTER]}"
        words = set(_WORD.findall(context.lower()))
        if not words.isdisjoint(self.supporting_words.split()):
            return round(min(self.score + _SUPPORT, 1.0), 2)
        return (
            self.score
            if words.isdisjoint(_NEGATIVE_CONTEXT_WORDS)
            else round(self.score - _DOUBT, 2)
        )


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


_CARD_CONTEXT_WORDS = (
    "amex card carte credit debit karte kreditkarte mastercard payment tarjeta visa"
)
_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon teléfono telephone téléphone"
)
_NETWORK_CONTEXT_WORDS = "address client host ip ipv server"

# The first four exceed the default threshold in any context. The lowest scores need a context boost.
RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        _find_email_addresses,
        bool,
        0.9,
        "contact correo courriel email mail",
    ),
    Recognizer(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        _matches(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        is_ipv4,
        0.7,
        _NETWORK_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        "([0-9][ -]?){12}",
        _matches(_DIGIT_RUN.pattern),
        is_card_number,
        0.8,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9]",
        _matches(r"\+[0-9][ ().0-9-]+[0-9]"),
        is_phone_number,
        0.7,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "embedded_card",
        "([0-9][ -]?){14}",
        _find_embedded_card_numbers,
        is_card_number,
        0.5,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "area_phone",
        r"\([0-9]{3}\)",
        _matches(r"(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])"),
        is_phone_number,
        0.6,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        "([0-9][ ./-]?){9}",
        _matches(r"(?<![\w.+-])[0-9]{2,5}(?:[ ./-][0-9]{2,8}){1,4}\b"),
        is_phone_number,
        0.25,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban", "[A-Z]{2}[0-9]{2}", _find_ibans, is_iban, 0.8, "account bank iban konto"
    ),
    Recognizer(
        "routing",
        "[0-9]{9}",
        _matches(r"\b[0-9]{9}\b"),
        is_routing_number,
        0.2,
        "aba routing",
    ),
    Recognizer(
        "ssn",
        "[0-9]-[0-9]{2}-[0-9]",
        _matches(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        is_social_security_number,
        0.5,
        "security social ssn",
    ),
    Recognizer(
        "ipv6",
        "[0-9A-Fa-f]{4}:[0-9A-Fa-f]*:",
        _matches(r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"),
        is_ipv6,
        0.6,
        _NETWORK_CONTEXT_WORDS,
    ),
    Recognizer(
        "secret",
        r"""[:=] ?["']?[A-Za-z0-9_+/-]{16}""",
        _matches(r"""[:=] ?["']?([A-Za-z0-9_+-][A-Za-z0-9_+/-]{15,}+=*)"""),
        is_random_looking,
        0.3,
        "apikey bearer credential key passwd password secret token",
    ),
)

SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("score", pa.float64()),
    ]
)
# Spans of these kinds are reported even when another span covers them.
BASE_KINDS = ("email", "ip", "card", "phone")


def _find_spans_by_row(texts: pa.Array, min_score: float) -> dict[int, list[Span]]:
    """Map each matching row to its spans, sorted by start offset and then recognizer order."""
    spans_by_row: dict[int, list[Span]] = {}
    candidate_rows = pc.indices_nonzero(pc.match_substring_regex(texts, "[0-9@:]"))
    candidate_texts = texts.take(candidate_rows)
    for recognizer in RECOGNIZERS:
        for row in candidate_rows.filter(
            pc.match_substring_regex(candidate_texts, recognizer.trigger)
        ):
            spans = recognizer.find(texts[row.as_py()].as_py())
            spans_by_row.setdefault(row.as_py(), []).extend(
                s for s in spans if s.score >= min_score
            )
    return {
        row: list(_drop_covered_spans(spans))
        for row, spans in spans_by_row.items()
        if spans
    }


def _drop_covered_spans(spans: list[Span]) -> Iterator[Span]:
    max_end = 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.kind in BASE_KINDS or span.end > max_end:
            yield span
        max_end = max(max_end, span.end)


def find_spans(min_score: float, texts: pa.Array) -> pa.Array:
    spans = _find_spans_by_row(texts, min_score)
    return pa.array(
        [spans.get(row, []) for row in range(len(texts))], pa.list_(SPAN_TYPE)
    )


def mask_spans(min_score: float, texts: pa.Array) -> pa.Array:
    """Replace PII spans with placeholder tags, returning null for texts with no spans."""
    masked = [None] * len(texts)
    for row, spans in _find_spans_by_row(texts, min_score).items():
        text, parts, cursor = texts[row].as_py(), [], 0
        for span in spans:
            if span.end > cursor:
                parts += text[cursor : span.start], f"<{span.kind.upper()}>"
                cursor = span.end
        masked[row] = "".join(parts) + text[cursor:]
    return pa.array(masked, pa.string())
