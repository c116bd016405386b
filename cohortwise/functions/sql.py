"""Scalar expressions, built as SQL text.

Model arithmetic has hundreds of terms. As text it reaches Catalyst in one call, where the same
tree of ``Column`` objects would take one call into the JVM per term.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from numbers import Integral, Real

# Plain numbers with an optional sign; no NaN, infinity, hex or type suffix.
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def quote_identifier(name: str) -> str:
    """Quote a column name."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(value: object) -> str:
    """Write a Python value, or a sequence of them, as a SQL literal that loses no digit."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, Integral):
        return str(value)
    if isinstance(value, Real):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return f"array({', '.join(to_sql_literal(item) for item in value)})"


def finite_or_null(expression: str) -> str:
    """Read a value as a double; null, NaN, infinity and non-numeric text all become null."""
    number = f"try_cast({expression} AS double)"
    return f"if(abs({number}) < double('inf'), {number}, NULL)"


def is_in(expression: str, values: Iterable) -> str:
    """Test membership; null is in no set."""
    listed = ", ".join(to_sql_literal(value) for value in values)
    return f"coalesce({expression} IN ({listed}), false)" if listed else "false"


def is_yes(expression: str) -> str:
    """Test for a Y flag in either case."""
    return is_in(f"string({expression})", ("Y", "y"))


def percent(part: str, whole: str) -> str:
    """Give a part in percent of a whole; null if the whole is 0."""
    return f"try_divide(100D * {part}, {whole})"


def zero_if_constant(spread: str, expression: str) -> str:
    """Aggregate a variance or deviation, with exactly 0 for equal values; merging partitions leaves a residue."""
    return f"{spread}({expression}) * int(min({expression}) < max({expression}))"


def clamp(expression: str, low: float | None = None, high: float | None = None) -> str:
    """Limit a value to a range that may be open at either end. Unlike ``least``, this keeps nulls."""
    cases = [
        f"WHEN {expression} {beyond} {to_sql_literal(bound)} THEN {to_sql_literal(bound)}"
        for beyond, bound in (("<", low), (">", high))
        if bound is not None
    ]
    return f"CASE {' '.join(cases)} ELSE {expression} END" if cases else expression


def band(expression: str, lowest: str, starts: Sequence[tuple[float, str]]) -> str:
    """Name the band of a value, given each band's inclusive lower bound in rising order; null stays null."""
    cases = [
        f"WHEN {expression} >= {to_sql_literal(start)} THEN {to_sql_literal(name)}"
        for start, name in reversed(starts)
    ]
    return f"CASE {' '.join(cases)} WHEN {expression} IS NOT NULL THEN {to_sql_literal(lowest)} END"


def lookup_expr(key: str, table: Mapping) -> str:
    """Look a key up in a small constant table, such as a figure per cluster; null if it is absent."""
    if not table:
        return "NULL"
    return f"try_element_at(map_from_arrays({to_sql_literal(table.keys())}, {to_sql_literal(table.values())}), {key})"


def escape_csv_field(text: str) -> str:
    """Write text as a field of CSV: in quotes, with its own doubled, if it holds a comma, a quote or a line break."""
    return f"""if({text} RLIKE '[,"\\r\\n]', concat('"', replace({text}, '"', '""'), '"'), {text})"""


def without_codegen(expression: str) -> str:
    """Keep the projection that holds a long expression out of whole-stage code generation.

    A fused stage is one method, and the JVM never compiles a method above 8,000 bytes, which makes it
    ten times slower. A projection with a lambda is generated on its own, in methods of a safe size.
    """
    return f"if(forall(array(0), unused -> true), {expression}, NULL)"


def random_key(seed: int, *columns: str) -> str:
    """Hash a row's key to a uniform 64-bit integer: the same on every layout and after every retry."""
    return (
        f"xxhash64({to_sql_literal(seed)}, {', '.join(map(quote_identifier, columns))})"
    )


def random_fraction(seed: int, *columns: str) -> str:
    """Hash a row's key to a uniform number from 0 up to, not including, 1."""
    return f"(shiftrightunsigned({random_key(seed, *columns)}, 11) / {to_sql_literal(2.0**53)})"
