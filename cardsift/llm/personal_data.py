"""Detect and mask e-mail addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The detectors run on the original text, and again after a cascade of transducers has normalized homoglyphs as well as
digits, "at" and "dot" spelled out in English, German, French or Spanish. Every character of the normalized text
maps back to its source offsets, so matches are reported and masked at their position in the original text.
The second pass also separates card and phone numbers from adjacent digits.
"""

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cardsift.functions.scalars import quoted
from cardsift.llm.batches import sanitize_utf8, with_kernel_columns

SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>"
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_terms = (
        sum(divmod(int(digit) << index % 2, 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(text: str) -> bool:
    return 8 <= len(_extract_digits(text)) <= 15


@dataclass(frozen=True)
class Detector:
    """Finds the leftmost, non-overlapping matches of a pattern that pass validation.

    If the pattern begins with a run of ``leading`` characters, it is tried only once per run, which finds the same
    matches in linear time. ``part`` is a fallback pattern for an identifier that has merged with an adjacent number.
    """

    pattern: str
    accepts: Callable[[str], bool] = bool
    leading: str = ""
    part: str = ""

    def find(self, text: str, with_parts: bool = False) -> Iterator[tuple[int, int]]:
        match_at = re.compile(self.pattern).match
        search_from = re.compile(
            f"(?<!{self.leading}){self.pattern}" if self.leading else self.pattern
        ).search
        position = 0
        while match := match_at(text, position) or search_from(text, position):
            position = match.end()
            if self.accepts(match[0]):
                yield match.span()
            elif with_parts and self.part:
                submatches = re.compile(self.part).finditer(text, *match.span())
                yield from (
                    submatch.span()
                    for submatch in submatches
                    if self.accepts(submatch[0])
                )


DETECTORS = {
    "email": Detector(
        r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        leading="[A-Za-z0-9._%+-]",
    ),
    "ip": Detector(r"[0-9]++(?:\.[0-9]++){3}", _is_ip, leading="[0-9]"),
    "card": Detector(
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_card,
        part=r"(?a)(?<![\d-])(?:\d{16}|\d{4}(?:-\d{4}){3}|(?<!\d{4} )\d{4}(?: \d{4}){3}(?! \d{4}))(?![\d-])",
    ),
    "phone": Detector(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _is_phone,
        part=r"(?a)\+(?:[ ().-]{0,2}\d){8,15}(?= )",
    ),
}

# Cyrillic and Greek letters, dashes and full stops that resemble ASCII but that Unicode normalization does not fold.
HOMOGLYPHS = {
    **dict(zip("аеіјорсѕухАВЕІЈКМНОРСЅТХ", "aeijopcsyxABEIJKMHOPCSTX")),
    **dict(zip("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX")),
    **dict.fromkeys("‐‑‒–−", "-"),
    **dict.fromkeys("。｡", "."),
}
LETTERS_FOR_DIGITS = {"O": "0", "o": "0", "I": "1", "l": "1"}

# Spelled-out digits and symbols in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGIT_WORDS = {
    word: str(digit)
    for names in DIGIT_NAMES
    for digit, word in enumerate(names.split())
}
PLUS_WORDS = "plus|más"
POINT_WORDS = "punkt|point|punto"
AT_SIGN_WORDS = "klammeraffe|arobase|arroba"

# Without brackets, "at" and "point" are common words. "At" counts as obfuscation only before an obfuscated dot and one
# of these domains, and "point" only before one of them or a digit. Together, as in "at this point", they never count.
COMMON_DOMAINS = (
    "com|org|net|edu|gov|info|biz|io|co|eu|uk|ca|au|de|ch|fr|es|nl|ru|jp|cn|example"
)

_DIGIT_WORD_PATTERN = rf"\b(?:{'|'.join(DIGIT_WORDS)})\b"
_BRACKETED_AT_PATTERN = rf" ?[\[({{<] ?(?:at|@|{AT_SIGN_WORDS}) ?[\])}}>] ?"
_SPACED_AT_PATTERN = rf" (?:@|{AT_SIGN_WORDS}) "
_BARE_POINT_PATTERN = rf" (?:{POINT_WORDS}) "
_MARKED_DOT_PATTERN = rf" ?[\[({{<] ?(?:dot|\.|{POINT_WORDS}) ?[\])}}>] ?| dot | \. "
_DOT_PATTERN = (
    rf"(?:{_MARKED_DOT_PATTERN}|{_BARE_POINT_PATTERN}(?=[0-9]|(?:{COMMON_DOMAINS})\b))"
)
_DOMAIN_LABEL_PATTERN = "[a-z0-9-]+"
_OBFUSCATED_HOST_PATTERN = rf"(?:{_DOMAIN_LABEL_PATTERN}\.){{0,4}}{_DOMAIN_LABEL_PATTERN}{_DOT_PATTERN}(?:{_DOMAIN_LABEL_PATTERN}(?:{_DOT_PATTERN}|\.)){{0,4}}(?:{COMMON_DOMAINS})\b"
_BARE_AT_PATTERN = (
    rf" at (?!{_DOMAIN_LABEL_PATTERN} point )(?={_OBFUSCATED_HOST_PATTERN})"
)

# After an identifier that is already complete, a single digit word, or a dot and a word, is treated as ordinary prose.
_CONTINUATION_PATTERN = re.compile(
    rf"[ ().-]+{_DIGIT_WORD_PATTERN}| (?:dot|\.) (?!(?:{COMMON_DOMAINS})$){_DOMAIN_LABEL_PATTERN}",
    re.IGNORECASE,
)

# Prefilter: a text without any of these cues cannot match. Latin letters up to U+017E are never folded to ASCII.
_SPELLED_CUES_PATTERN = rf"{_DIGIT_WORD_PATTERN}[ ().,-]+{_DIGIT_WORD_PATTERN}|{_BRACKETED_AT_PATTERN}|{_SPACED_AT_PATTERN}|{_MARKED_DOT_PATTERN}|{_BARE_POINT_PATTERN}"
_PII_CUES_PATTERN = rf"[0-9@]|[^\x00-\x7F\xC0-\x{{17E}}]|(?i:{_SPELLED_CUES_PATTERN})"

# (start, end, replacement), where the replacement is a single character or empty.
Edit = tuple[int, int, str]


def _fold_to_ascii(char: str) -> str:
    """Return the character's ASCII look-alike, an empty string if it is invisible, or else the character itself."""
    if unicodedata.category(char) == "Cf":
        return ""
    folded = HOMOGLYPHS.get(char) or str(
        unicodedata.decimal(char, unicodedata.normalize("NFKC", char))
    )
    return folded if len(folded) == 1 and folded.isascii() else char


def fold_look_alikes(text: str) -> Iterator[Edit]:
    """Yield edits that fold homoglyphs to ASCII and remove invisible characters.

    Covers full-width, mathematical, Cyrillic and Greek look-alikes, and digits of other scripts.
    """
    non_ascii = (
        () if text.isascii() else (char for char in set(text) if not char.isascii())
    )
    if replacements := {
        char: folded for char in non_ascii if (folded := _fold_to_ascii(char)) != char
    }:
        yield from (
            (index, index + 1, replacements[char])
            for index, char in enumerate(text)
            if char in replacements
        )


def fold_letters_in_numbers(text: str) -> Iterator[Edit]:
    """Yield edits that replace letters used as digits, as in ``4O12`` or ``1l1``."""
    for match in re.finditer(r"\b[OoIl]*+[0-9][0-9OoIl]*+\b", text):
        replacements = (
            (index, LETTERS_FOR_DIGITS.get(text[index]))
            for index in range(*match.span())
        )
        yield from ((index, index + 1, digit) for index, digit in replacements if digit)


def read_spelled_digits(text: str) -> Iterator[Edit]:
    """Yield edits that convert spelled-out digits and plus signs: ``plus four nine`` becomes ``+49``."""
    pattern = rf"({_DIGIT_WORD_PATTERN})(?:(?:,? |-)(?={_DIGIT_WORD_PATTERN}))?|\b(?:{PLUS_WORDS}) (?=[0-9]|{_DIGIT_WORD_PATTERN})"
    for match in re.finditer(pattern, text, re.IGNORECASE | re.ASCII):
        yield *match.span(), DIGIT_WORDS[match[1].lower()] if match[1] else "+"


def read_separators(text: str) -> Iterator[Edit]:
    """``ann [at] example dot org`` becomes ``ann@example.org``."""
    pattern = rf"\b(?:({_BRACKETED_AT_PATTERN}|{_SPACED_AT_PATTERN}(?=[a-z])|{_BARE_AT_PATTERN})|{_DOT_PATTERN})\b"
    for match in re.finditer(pattern, text, re.IGNORECASE | re.ASCII):
        yield *match.span(), "@" if match[1] else "."


TRANSDUCERS = (
    fold_look_alikes,
    fold_letters_in_numbers,
    read_spelled_digits,
    read_separators,
)


@dataclass(frozen=True)
class Rewritten:
    """A text with an offset mapping: character ``i`` maps to the source range from ``starts[i]`` up to ``ends[i]``."""

    text: str
    starts: np.ndarray
    ends: np.ndarray

    def source_of(self, start: int, end: int) -> tuple[int, int]:
        return int(self.starts[start]), int(self.ends[end - 1])

    def edited(self, edits: Iterable[Edit]) -> "Rewritten":
        parts = []
        cursor = 0
        ends = self.ends.copy()
        keep_mask = np.ones(len(self.text), bool)
        for start, end, replacement in edits:
            parts += self.text[cursor:start], replacement
            ends[start], keep_mask[start + len(replacement) : end], cursor = (
                ends[end - 1],
                False,
                end,
            )
        return (
            Rewritten(
                "".join(parts) + self.text[cursor:],
                self.starts[keep_mask],
                ends[keep_mask],
            )
            if parts
            else self
        )


def deobfuscate(text: str) -> Rewritten:
    rewritten = Rewritten(text, np.arange(len(text)), np.arange(1, len(text) + 1))
    for transducer in TRANSDUCERS:
        rewritten = rewritten.edited(transducer(rewritten.text))
    return rewritten


def find_spans(text: str) -> list[Span]:
    """Return all PII spans, ordered by kind and then position. Those missed by the first pass are ``disguised``."""
    normalized, spans = deobfuscate(text), []
    for kind, detector in DETECTORS.items():
        raw_end_by_start = dict(detector.find(text))
        kind_spans = [
            Span(kind, start, end, False) for start, end in raw_end_by_start.items()
        ]
        for offsets in detector.find(normalized.text, with_parts=True):
            start, end = normalized.source_of(*offsets)
            raw_end = raw_end_by_start.get(start)
            if (
                raw_end is None
                or raw_end != end
                and not _CONTINUATION_PATTERN.fullmatch(text[raw_end:end])
            ):
                kind_spans.append(Span(kind, start, end, True))
        spans += sorted(kind_spans)
    return spans


def mask(text: str, spans: Iterable[Span]) -> str:
    """Replace spans with placeholders such as ``[EMAIL]``. Overlapping spans share the placeholder of the first."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _may_contain_pii(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, _PII_CUES_PATTERN).fill_null(False)


def _find_spans_batch(texts: pa.Array) -> dict:
    candidate_flags = _may_contain_pii(texts).to_pylist()
    return {
        "spans": [
            find_spans(text.as_py()) if is_candidate else []
            for text, is_candidate in zip(texts, candidate_flags)
        ]
    }


def _mask_batch(texts: pa.Array) -> dict:
    candidate_flags = _may_contain_pii(texts)
    masked_texts = [
        mask(text, find_spans(text))
        for text in texts.filter(candidate_flags).to_pylist()
    ]
    return {
        "text": pc.replace_with_mask(
            texts, candidate_flags, pa.array(masked_texts, texts.type)
        )
    }


def with_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``: each match's kind, start and exclusive end in code points of ``text``, and obfuscation flag.

    Each row is scanned independently, in full and in linear time, so duplicate rows get identical results and empty
    input gives empty output. Null and empty texts have no spans. Other columns pass through; an existing ``spans``
    column is replaced.
    """
    return with_kernel_columns(
        docs, _find_spans_batch, f"spans {SPANS_TYPE}", sanitize_utf8()
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Mask the PII that ``with_personal_data`` detects in ``text``, preserving nulls, rows and all other columns."""
    masked_df = with_kernel_columns(docs, _mask_batch, "text string", sanitize_utf8())
    return masked_df.select(*map(quoted, docs.columns))
