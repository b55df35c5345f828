"""Rule-based detection of PII with a verifiable format. Matches are always redacted."""

from collections.abc import Callable, Iterator

import regex

Span = tuple[str, int, int]


def extract_digits(value: str) -> str:
    return regex.sub("[^0-9]+", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ipv4_address(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    return 13 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


# (*SKIP) keeps the search linear. It is safe because a match that fails at the start of a character
# run also fails at every later position in that run.
_RULES: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"), _is_ipv4_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda v: 9 <= len(extract_digits(v)) <= 15,
    ),
}

RULE_KINDS = tuple(_RULES)


def find_rule_spans(line: str) -> Iterator[Span]:
    """Yield each rule's leftmost non-overlapping matches, skipping those that fail validation."""
    for kind, (pattern, is_valid) in _RULES.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(line)
            if is_valid(match[0])
        )
