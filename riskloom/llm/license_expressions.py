"""Parse SPDX licence expressions with the shunting-yard algorithm and score how much they restrict reuse."""

from __future__ import annotations

import re
from typing import NamedTuple

# How much each licence family restricts reuse, from public domain (0) to no reuse permitted (1).
# Identifiers are mapped to a family by longest prefix match.
RESTRICTION_SCORES = {
    **dict.fromkeys(("cc0", "unlicense", "0bsd", "public-domain"), 0.0),
    **dict.fromkeys(
        ("mit", "apache", "bsd", "isc", "zlib", "bsl", "psf", "python", "cc-by"), 0.2
    ),
    **dict.fromkeys(("lgpl", "mpl", "epl", "cddl"), 0.4),
    **dict.fromkeys(("gpl", "gfdl", "eupl", "odbl", "cc-by-sa"), 0.6),
    **dict.fromkeys(("agpl", "sspl"), 0.7),
    **dict.fromkeys(("cc-by-nc", "cc-by-nd", "busl"), 0.9),
    "proprietary": 1.0,
}
UNKNOWN_RESTRICTION_SCORE = 0.8

# Exceptions that let other works link to a copyleft work, lowering its score to that of weak copyleft.
_LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "llvm-exception",
    "linux-syscall-note",
)
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")


class LicenseTerms(NamedTuple):
    """The licences in an expression and the restriction score of the most permissive choice it allows."""

    labels: tuple[str, ...]
    restriction: float


def normalise_license_id(identifier: str) -> str:
    """Return the short form of an identifier, e.g. ``gpl-3`` for ``gpl-3.0-or-later``."""
    return re.sub(r"(\.0)?(\+|-only|-or-later)?$", "", identifier)


def get_restriction_score(label: str) -> float:
    families = [
        family for family in RESTRICTION_SCORES if f"{label}-".startswith(f"{family}-")
    ]
    return (
        RESTRICTION_SCORES[max(families, key=len)]
        if families
        else UNKNOWN_RESTRICTION_SCORE
    )


def to_postfix(line: str) -> list[str]:
    """Convert the expression at the start of ``line`` to postfix. WITH has the highest precedence, then AND, then OR.

    Text after a complete expression is ignored. Raises ``ValueError`` if the expression is incomplete.
    """
    output: list[str] = []
    operator_stack: list[str] = []
    line = line.lower()
    position = 0
    expects_operand = True
    while match := _TOKEN.match(line, position):
        token, position = match[1], match.end()
        if expects_operand and token == "(":
            operator_stack.append(token)
        elif expects_operand and token != ")" and token not in _PRECEDENCE:
            output.append(token)
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and "(" in operator_stack:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
        else:
            break
    if expects_operand or "(" in operator_stack:
        raise ValueError("incomplete licence expression")
    return output + operator_stack[::-1]


def evaluate(line: str) -> LicenseTerms:
    """Score an expression: OR takes the lower score, AND the higher, and WITH a linking exception weakens copyleft.

    A malformed expression gets the label ``unknown``.
    """
    try:
        postfix = to_postfix(line)
    except ValueError:
        return LicenseTerms(("unknown",), UNKNOWN_RESTRICTION_SCORE)
    stack: list[tuple[set[str], float]] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append(
                (
                    {normalise_license_id(token)},
                    get_restriction_score(normalise_license_id(token)),
                )
            )
            continue
        (right_labels, right), (labels, left) = stack.pop(), stack.pop()
        if token == "with":
            can_link = left <= RESTRICTION_SCORES["agpl"] and all(
                name.startswith(_LINKING_EXCEPTIONS) for name in right_labels
            )
            stack.append(
                (labels, min(left, RESTRICTION_SCORES["lgpl"]) if can_link else left)
            )
        else:
            labels |= right_labels
            stack.append(
                (labels, min(left, right) if token == "or" else max(left, right))
            )
    labels, restriction = stack.pop()
    return LicenseTerms(tuple(sorted(labels)), restriction)
