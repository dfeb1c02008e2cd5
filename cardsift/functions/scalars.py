"""Arithmetic expressions that never raise or return NaN, regardless of ANSI mode."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SCORE = 1e-300


def with_sql_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions. An expression may reference new columns listed before it."""
    return df.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def to_aliased_columns(columns: Mapping[str, str]) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in columns.items()]


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def flag(condition: str) -> str:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return f"CASE WHEN {condition} THEN 1 ELSE 0 END"


def safe_divide(dividend: str, divisor: str, default: int = 0) -> str:
    """Divide as doubles, returning ``default`` for a null input or a zero divisor."""
    return f"coalesce(try_divide(double({dividend}), double({divisor})), {default})"


def to_cents(amount: str) -> str:
    """Convert a DECIMAL(12,2) amount to whole cents.

    Cents are exact in a double, so their ratios are correctly rounded and safe to compare with a threshold like 0.8.
    """
    return f"rint(double({amount}) * 100)"


def clip(value: str, low: int, high: int) -> str:
    """Clip a non-null value to ``[low, high]``."""
    return f"least(greatest({value}, {low}), {high})"


def clip_lower(value: str, low: int) -> str:
    """Clip a value to a minimum of ``low``. Unlike ``greatest``, this preserves nulls."""
    return f"CASE WHEN {value} < {low} THEN {low} ELSE {value} END"


def differs_or_null(left: str, right: str) -> str:
    """Check whether the values differ or either is null. A null location never matches, even against another null."""
    return f"coalesce({left} <> {right}, true)"


def rounded_quotient(dividend: str, divisor: str, scale: int) -> str:
    """Divide two non-negative integers exactly and round half to even. A zero divisor returns null.

    Dividing in floating point first could round an exact tie in the wrong direction.
    """
    scaled = f"(CAST({dividend} AS DECIMAL(38,0)) * {10**scale})"
    quotient = f"({scaled} div ({divisor}))"
    rounds_up = flag(f"2 * ({scaled} % ({divisor})) + {quotient} % 2 > ({divisor})")
    return (
        f"CASE WHEN ({divisor}) > 0 THEN ({quotient} + {rounds_up}) / {10**scale} END"
    )


def exact_stddev_pop(count: str, total: str, sum_squares: str) -> str:
    """Compute the population standard deviation of integers from their decimal sum and sum of squares.

    The sum of squares is re-centred on the integer nearest the mean using integer arithmetic. This avoids catastrophic
    cancellation and gives exactly 0 for constant values. Empty input also returns 0.
    """
    n = f"greatest({count}, 1)"
    rounded_mean = f"bigint(rint(double({total}) / {n}))"
    residual = f"({total} - CAST({rounded_mean} AS DECIMAL(18,0)) * {n})"
    centred_sum_squares = (
        f"double({sum_squares} - {rounded_mean} * ({total} + {residual}))"
    )
    return f"sqrt(greatest({centred_sum_squares} / {n} - pow(double({residual}) / {n}, 2), 0))"


def sigmoid(log_odds: str) -> str:
    """Apply the logistic function, flushing negligible results (below ``MIN_SCORE``) to 0."""
    probability = f"1 / (1 + exp(-({log_odds})))"
    return f"CASE WHEN {probability} < {MIN_SCORE} THEN 0 ELSE {probability} END"


def log_loss(log_odds: str, label: str) -> str:
    """Compute the log loss (natural log) for a 0/1 label, using a numerically stable form that cannot overflow."""
    return f"(greatest({log_odds}, 0) + log1p(exp(-abs({log_odds}))) - {label} * {log_odds})"


def double_literal(value: float) -> str:
    """Format a finite double as a SQL literal that round-trips exactly."""
    return f"({float(value)!r}D)"


def array_of(expressions: Iterable[str], element_type: str) -> str:
    """Build an array from the expressions, casting each to ``element_type``."""
    return (
        "array("
        + ", ".join(f"CAST({sql} AS {element_type})" for sql in expressions)
        + ")"
    )


def without_whole_stage_codegen(array: str) -> str:
    """Wrap an array in an identity transform that excludes its projection from whole-stage code generation.

    When fused with a scan, dozens of elements generate a method too large for the JVM to compile. A standalone
    projection is split into small methods. The lambda forces this regardless of the executing session's configuration.
    """
    return f"transform(array({array}), whole -> whole)[0]"
