"""Parse and evaluate SPDX license expressions, such as `MIT OR (GPL-2.0 WITH an-exception)`."""

from __future__ import annotations

import re
from typing import NamedTuple

UNKNOWN = "unknown"

# Restriction score per license family, from 0 (unrestricted) to 1 (no reuse allowed).
RESTRICTION_SCORES = {
    "public-domain": 0.0,
    "apache": 0.1,
    "bsd": 0.1,
    "isc": 0.1,
    "mit": 0.1,
    "cc-by": 0.2,
    "epl": 0.4,
    "lgpl": 0.4,
    "mpl": 0.4,
    "cc-by-sa": 0.5,
    "gfdl": 0.5,
    "gpl": 0.6,
    "agpl": 0.7,
    UNKNOWN: 0.8,
    "cc-by-nc": 0.9,
    "cc-by-nd": 0.9,
    "all-rights-reserved": 1.0,
}

# Strong copyleft with an exception (e.g. a linking exception) is scored as weak copyleft.
_EXCEPTION_SCORES = {
    "agpl": RESTRICTION_SCORES["lgpl"],
    "gpl": RESTRICTION_SCORES["lgpl"],
}

# Identifiers that do not begin with the name of their family.
_ALIASES = {"0bsd": "bsd", "cc0": "public-domain", "unlicense": "public-domain"}

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*")
_FAMILY_PATTERN = re.compile(
    "({})(?![a-z])".format(
        "|".join(sorted([*RESTRICTION_SCORES, *_ALIASES], key=len, reverse=True))
    )
)


class LicenseTerms(NamedTuple):
    """The license families in an expression and the score of its least restrictive option."""

    families: frozenset[str]
    restriction: float


def evaluate(expression: str) -> LicenseTerms:
    """Evaluate an expression: OR takes the min score, AND the max, and WITH applies an exception.

    Parsing is case-insensitive and ignores tokens after a complete expression. Raises ValueError if
    the text does not start with a valid expression.
    """
    stack: list[str | LicenseTerms] = []
    for token in to_postfix(expression):
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            if not (isinstance(left, str) and isinstance(right, str)):
                raise ValueError("WITH joins one licence and one exception")
            base_terms = _resolve_operand(left)
            adjusted_score = _EXCEPTION_SCORES.get(
                get_license_family(left), base_terms.restriction
            )
            stack.append(LicenseTerms(base_terms.families, adjusted_score))
        else:
            left = _resolve_operand(left)
            right = _resolve_operand(right)
            combine = min if token == "or" else max
            restriction = combine(left.restriction, right.restriction)
            stack.append(LicenseTerms(left.families | right.families, restriction))
    return _resolve_operand(stack.pop())


def to_postfix(expression: str) -> list[str]:
    """Convert an expression to postfix tokens using Dijkstra's shunting-yard algorithm."""
    output: list[str] = []
    operator_stack: list[str] = []
    depth, needs_operand = 0, True

    def pop_operators(min_precedence: int) -> None:
        while (
            operator_stack and _PRECEDENCE.get(operator_stack[-1], 0) >= min_precedence
        ):
            output.append(operator_stack.pop())

    for token in _TOKEN_PATTERN.findall(expression.lower()):
        if needs_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif needs_operand and token != ")" and token not in _PRECEDENCE:
            output.append(token)
            needs_operand = False
        elif not needs_operand and token in _PRECEDENCE:
            pop_operators(_PRECEDENCE[token])
            operator_stack.append(token)
            needs_operand = True
        elif not needs_operand and token == ")" and depth:
            pop_operators(1)
            operator_stack.pop()
            depth -= 1
        else:
            break
    if needs_operand or depth:
        raise ValueError(f"Incomplete licence expression: {expression!r}")
    pop_operators(1)
    return output


def get_license_family(identifier: str) -> str:
    """Return the family of a lowercase identifier, e.g. `gpl` for `gpl-3.0-or-later`."""
    match = _FAMILY_PATTERN.match(identifier)
    return _ALIASES.get(match[1], match[1]) if match else UNKNOWN


def _resolve_operand(operand: str | LicenseTerms) -> LicenseTerms:
    if isinstance(operand, str):
        return LicenseTerms(
            frozenset([get_license_family(operand)]),
            RESTRICTION_SCORES[get_license_family(operand)],
        )
    return operand
