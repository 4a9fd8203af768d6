"""Account and merchant id checks.

A well-formed id is 1 to 80 characters, each an ASCII letter, digit, '_' or
'-'. The value is checked as stored: no trimming, case kept. The regex is
anchored with ``\\A`` and ``\\z`` because ``$`` would accept a trailing
newline.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex used on the JVM side; the Python pattern checks request parameters.
ID_REGEX = r"\A[A-Za-z0-9_-]{1,80}\z"
_ID_PY = re.compile(r"[A-Za-z0-9_-]{1,80}")


def is_valid_id(col: Column | str) -> Column:
    """True when the value is a well-formed id; false for null or anything else."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(ID_REGEX), F.lit(False))


def check_id_param(value: object, what: str = "id") -> str:
    """Validate an id passed as a request parameter; raise ValueError if malformed."""
    if not isinstance(value, str) or _ID_PY.fullmatch(value) is None:
        raise ValueError(f"invalid {what}: must be 1 to 80 ASCII letters, digits, '_' or '-'")
    return value


def check_range_param(value: object, low: int, high: int, what: str) -> int:
    """Validate an integer parameter against an inclusive range."""
    if isinstance(value, bool) or not isinstance(value, int) or not low <= value <= high:
        raise ValueError(f"{what} must be an integer from {low} to {high}")
    return value
