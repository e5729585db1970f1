"""Set expressions over periods, such as ``[2024-12] EXCEPT ([2024-10] OR [2024-11])``.

A date-time prefix in brackets denotes the set of URLs in that period. As in SQL, ``AND`` has higher
precedence than ``OR`` and ``EXCEPT``, which are left-associative.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import bitwise_not

from logtally.functions.periods import Period, parse_period

_OPERATORS_BY_PRECEDENCE = (("OR", "EXCEPT"), ("AND",))
_TOKEN_PATTERN = re.compile(r"\[[^\[\]]*\]|\w+|\S")


class MalformedExpression(ValueError):
    """Raised when a string cannot be parsed as a set expression."""


class SetOperation(NamedTuple):
    """A binary set operator and its two operands."""

    operator: str
    left: Period | SetOperation
    right: Period | SetOperation


SetExpression = Period | SetOperation


def parse_expression(text: str, calendar_years: bool = False) -> SetExpression:
    """Parse a set expression; raise :class:`MalformedExpression` for bad syntax or ``MalformedPeriod`` for a bad prefix."""
    tokens = deque([*_TOKEN_PATTERN.findall(text), ""])

    def unexpected_token_error(token: str, expected: str) -> MalformedExpression:
        found = repr(token) if token else "the end"
        return MalformedExpression(
            f"malformed expression {text!r}: expected {expected} but found {found}"
        )

    def parse_binary(precedence: int = 0) -> SetExpression:
        if precedence == len(_OPERATORS_BY_PRECEDENCE):
            return parse_operand()
        left = parse_binary(precedence + 1)
        while tokens[0].upper() in _OPERATORS_BY_PRECEDENCE[precedence]:
            left = SetOperation(
                tokens.popleft().upper(), left, parse_binary(precedence + 1)
            )
        return left

    def parse_operand() -> SetExpression:
        token = tokens.popleft()
        if token == "(":
            return parse_until(")")
        if token.startswith("[") and token.endswith("]"):
            return parse_period(token[1:-1], calendar_years)
        raise unexpected_token_error(token, "a [period] or '('")

    def parse_until(terminator: str) -> SetExpression:
        expression = parse_binary()
        token = tokens.popleft()
        if token != terminator:
            raise unexpected_token_error(
                token,
                f"AND, OR, EXCEPT or {repr(terminator) if terminator else 'the end'}",
            )
        return expression

    return parse_until("")


def periods_in(expression: SetExpression) -> set[Period]:
    """Return the periods referenced by an expression."""
    if isinstance(expression, Period):
        return {expression}
    return periods_in(expression.left) | periods_in(expression.right)


def evaluate_on_bitmaps(
    expression: SetExpression, get_bitmap: Callable[[Period], Column]
) -> Column:
    """Evaluate an expression with bitwise operations on integer bitmaps, each encoding part of a period's set."""
    if isinstance(expression, Period):
        return get_bitmap(expression)
    left = evaluate_on_bitmaps(expression.left, get_bitmap)
    right = evaluate_on_bitmaps(expression.right, get_bitmap)
    if expression.operator == "OR":
        return left.bitwiseOR(right)
    return left.bitwiseAND(
        right if expression.operator == "AND" else bitwise_not(right)
    )
