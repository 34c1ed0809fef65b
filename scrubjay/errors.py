"""Errors raised when input data would break a target table."""

from __future__ import annotations


class ValidationError(RuntimeError):
    """A staged table would violate its key or type constraints.

    Raised before anything is written, so earlier outputs stay untouched.
    ``problems`` maps a check name to the number of offending rows or keys.
    """

    def __init__(self, table: str, problems: dict[str, int]):
        self.table = table
        self.problems = dict(problems)
        detail = ", ".join(f"{k}={v}" for k, v in sorted(self.problems.items()))
        super().__init__(f"{table}: validation failed ({detail})")
