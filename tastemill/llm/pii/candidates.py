"""Candidate span generation and feature extraction for PII detection."""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tastemill.llm.kernels.texts import sizes_to_offsets
from tastemill.llm.pii.rules import Span, extract_digits, passes_luhn

_AT = r"(?: ?[\[({]at[\])}] ?| at )"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
_NUMBER_PATTERN = r"(?<![\w.])\(?[0-9](?:[ ().-]{0,2}[0-9]){%d,%d}(?!\w)"

_GENERATORS = [
    (kind, regex.compile(pattern))
    for kind, pattern in [
        ("spelled_email", rf"(?i)[\w.+-]++(*SKIP){_AT}[\w-]++(?:{_DOT}[\w-]++)+"),
        ("ipv6", r"(?i)(?<![\w:])[0-9a-f]{0,4}(?::[0-9a-f]{0,4}){2,7}(?![\w:])"),
        ("local_phone", _NUMBER_PATTERN % (6, 11)),
        ("national_id", _NUMBER_PATTERN % (8, 10)),
        ("account", _NUMBER_PATTERN % (9, 18)),
        ("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
        ("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{20,}+={0,2}"),
        ("secret", r"""[=:] ?["']?\K[^\s"']{6,}"""),
    ]
]

# Line prefilter: rules and generators only match lines containing this pattern, and no match spans
# multiple lines.
_CANDIDATE_LINE_PATTERN = rf"(?i)[0-9@=:]|{_AT}[^ ]+{_DOT}[^ ]"

# Keywords checked just before a candidate. Context keywords are evidence for a specific kind;
# negative keywords are evidence against all kinds.
_CONTEXT_KEYWORDS = {
    "spelled_email": {"contact", "email", "mail", "reach", "write"},
    "ipv6": {"addr", "address", "client", "host", "ip"},
    "local_phone": {
        "call",
        "cell",
        "fax",
        "mobile",
        "phone",
        "tel",
        "telefon",
        "teléfono",
    },
    "national_id": {"insurance", "passport", "security", "ssn", "taxpayer"},
    "account": {"account", "card", "carte", "konto", "tarjeta", "visa"},
    "iban": {"account", "bank", "iban", "transfer"},
    "secret": {"auth", "bearer", "key", "passwd", "password", "pwd", "secret", "token"},
}
_NEGATIVE_KEYWORDS = {
    *(
        "build",
        "checksum",
        "commit",
        "digest",
        "invoice",
        "isbn",
        "md",
        "order",
        "part",
        "serial",
    ),
    *("sha", "sku", "timestamp", "total", "tracking", "version"),
}

CANDIDATE_KINDS = tuple(_CONTEXT_KEYWORDS)

_CONTEXT_CHARS = 32
_CHARACTER_CLASSES = [
    regex.compile(c) for c in ("[0-9]", "[a-z]", "[A-Z]", "[0-9a-fA-F]", r"\W")
]
_DATE = regex.compile(
    r"(19|20)\d\d[.-][01]\d[.-][0-3]\d|[0-3]\d[.-][0-3]\d[.-](19|20)\d\d"
)


def find_candidate_lines(texts: pa.Array) -> Iterator[tuple[int, int, str]]:
    """Return ``(row index, code point offset, line)`` for each line that may contain PII."""
    lines_by_row = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_by_row.flatten()
    row_ids = lines_by_row.value_parent_indices().to_numpy()
    starts = sizes_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    matched = np.flatnonzero(pc.match_substring_regex(lines, _CANDIDATE_LINE_PATTERN))
    offsets = starts[matched] - starts[np.searchsorted(row_ids, row_ids[matched])]
    return zip(
        row_ids[matched].tolist(), offsets.tolist(), lines.take(matched).to_pylist()
    )


def find_candidate_spans(line: str) -> list[Span]:
    """Return the deduplicated candidate spans from all generators. Spans may overlap."""
    spans = (
        (kind, *match.span())
        for kind, pattern in _GENERATORS
        for match in pattern.finditer(line)
    )
    return list(dict.fromkeys(spans))


def features(line: str, kind: str, start: int, end: int) -> list[float]:
    """Build a feature vector from a candidate's kind, format and preceding context."""
    value = line[start:end]
    context = line[max(0, start - _CONTEXT_CHARS) : start]
    digits = extract_digits(value)
    char_counts = Counter(value)
    lengths = [len(token) for token in regex.findall(r"[^\W_]+", value)] or [0]
    context_words = set(regex.findall(r"[^\W\d_]+", context.lower())[-3:])
    return [
        *(kind == candidate_kind for candidate_kind in CANDIDATE_KINDS),
        len(value),
        len(digits),
        *(len(pattern.findall(value)) / len(value) for pattern in _CHARACTER_CLASSES),
        *(char_counts[char] for char in " -.:/_(["),
        *(
            len(lengths),
            lengths[0],
            lengths[len(lengths) // 2],
            lengths[-1],
            max(lengths),
            min(lengths),
        ),
        -sum(n / len(value) * math.log2(n / len(value)) for n in char_counts.values()),
        int(digits[:2] or -1),
        passes_luhn(digits),
        kind == "iban" and iban_remainder(value) == 1,
        bool(_DATE.match(value)),
        "dot" in value.lower(),
        bool(context_words & _CONTEXT_KEYWORDS[kind]),
        bool(context_words & _NEGATIVE_KEYWORDS),
        context.rstrip(" \"'").endswith(("=", ":")),
        context.endswith(("$", "€", "£", "#", "/")),
    ]


def iban_remainder(value: str) -> int:
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
