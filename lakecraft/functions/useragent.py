"""User-agent parts, as the web-log parser reports them.

Each part is the leftmost match of a fixed, unanchored pattern; an absent part is the empty
string. The leftmost browser token wins, so an Edge agent that also names Chrome reports Chrome.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the agent parts: (output column, regex, capture group; 0 is the whole match).
USER_AGENT_PARTS: tuple[tuple[str, str, int], ...] = (
    ("platform", r"^([^ ]+)", 1),
    ("os_device", r"\(([^)]+)\)", 1),
    ("browser_engine", r"AppleWebKit/\d+\.\d+", 0),
    ("browser", r"(Chrome|Safari|Firefox|Edge)/[\d.]+", 0),
)


def user_agent_parts(col: Column | str) -> dict[str, Column]:
    """Columns ``platform``, ``os_device``, ``browser_engine`` and ``browser`` of an agent string."""
    c = F.col(col) if isinstance(col, str) else col
    return {name: F.regexp_extract(c, regex, group) for name, regex, group in USER_AGENT_PARTS}


def browser_family(col: Column | str) -> Column:
    """The browser name before ``/``, or ``other`` when no browser was recognised."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == "", F.lit("other")).otherwise(F.substring_index(c, "/", 1))
