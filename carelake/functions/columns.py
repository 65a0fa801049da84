"""Column expressions shared by the staging, dimension and fact builders.

Every helper returns a ``Column`` built from Spark built-ins, so the work stays
inside whole-stage code generation; none of them touches Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions import lookups

NULL_TOKENS = ("NULL", "null", "")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Trim spaces; the tokens NULL, null and the empty string become NULL."""
    v = F.trim(col(c))
    return F.when(~v.isin(*NULL_TOKENS), v)


def strip_money(c: str | Column) -> Column:
    """Remove every '$' and ',' and surrounding spaces; empty text becomes NULL."""
    v = F.trim(F.translate(col(c), "$,", ""))
    return F.when(v != "", v)


def parse_amount(c: str | Column, scale: int = 2) -> Column:
    """Formatted money such as ' $1,234.50 ' as decimal(18, scale)."""
    return strip_money(c).cast(f"decimal(18,{scale})")


def parse_whole(c: str | Column) -> Column:
    """Formatted count such as '1,049' as a whole number (bigint)."""
    return strip_money(c).cast("decimal(38,0)").cast("bigint")


def null_sentinels(c: str | Column, sentinels: Sequence[str]) -> Column:
    v = col(c)
    return F.when(~v.isin(*sentinels), v) if sentinels else v


def parse_rounded(c: str | Column, sentinels: Sequence[str] = ("N/A",)) -> Column:
    """Count text, sentinels NULL, rounded half away from zero ('45.0' -> 45)."""
    return null_sentinels(c, sentinels).cast("decimal(38,0)").cast("bigint")


def parse_decimal(c: str | Column, precision: int, scale: int,
                  sentinels: Sequence[str] = ("N/A",)) -> Column:
    return null_sentinels(c, sentinels).cast(f"decimal({precision},{scale})")


def parse_count(c: str | Column, strict: bool = True) -> Column:
    """Whole-number text as bigint; strict fails on other text, lenient gives NULL."""
    return col(c).cast("bigint") if strict else col(c).try_cast("bigint")


def parse_mdy(c: str | Column) -> Column:
    """Month/day/year with one- or two-digit month and day; bad text gives NULL."""
    return F.try_to_date(col(c), "M/d/yyyy")


def first_match(c: Column, rules: Iterable[tuple[Sequence[str], str]], default: str | None,
                transform=None) -> Column:
    """Label of the first rule whose substring the text contains."""
    v = transform(c) if transform is not None else c
    expr = None
    for patterns, label in rules:
        cond = None
        for p in patterns:
            cond = v.contains(p) if cond is None else (cond | v.contains(p))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default) if default is not None else expr


def classify_ownership(c: str | Column, corrected: bool = False) -> Column:
    rules = lookups.OWNERSHIP_RULES_CORRECTED if corrected else lookups.OWNERSHIP_RULES
    v = F.upper(col(c))
    return F.coalesce(first_match(v, rules, None), F.lit(lookups.OWNERSHIP_DEFAULT))


def classify_measure(c: str | Column) -> Column:
    v = col(c)
    return F.coalesce(first_match(v, lookups.MEASURE_CATEGORY_RULES, None),
                      F.lit(lookups.MEASURE_CATEGORY_DEFAULT))


def by_range(v: Column, bands: Iterable[tuple[float, float, str]], default: str) -> Column:
    """Label of the first inclusive numeric band holding the value."""
    expr = None
    for lo, hi, label in bands:
        cond = v.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def below_bands(v: Column, bands: Iterable[tuple[float, str]], default: str) -> Column:
    """Label of the first band whose exclusive upper bound exceeds the value."""
    expr = None
    for bound, label in bands:
        expr = F.when(v < bound, label) if expr is None else expr.when(v < bound, label)
    return expr.otherwise(default)


def at_least_bands(v: Column, bands: Iterable[tuple[float, str]], default: str) -> Column:
    expr = None
    for bound, label in bands:
        expr = F.when(v >= bound, label) if expr is None else expr.when(v >= bound, label)
    return expr.otherwise(default)


def drg_category(code: str | Column) -> Column:
    prefix = F.substring(col(code), 1, lookups.DRG_CATEGORY_PREFIX).try_cast("int")
    return by_range(prefix, lookups.DRG_CATEGORY_BANDS, lookups.DRG_CATEGORY_DEFAULT)


def ruca_class(code: str | Column, floor: bool = False) -> Column:
    """Urban/rural class of a RUCA code: exact integer values, or floored when corrected."""
    v = col(code).try_cast("double")
    if floor:
        v = F.floor(v).cast("double")
    expr = None
    for values, label in lookups.RUCA_CLASSES:
        cond = v.isin(*[float(x) for x in values])
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(lookups.RUCA_DEFAULT)


def census(state: str | Column, corrected: bool = False) -> tuple[Column, Column]:
    """(region, division) of a state abbreviation."""
    table = lookups.CENSUS_DIVISIONS_CORRECTED if corrected else lookups.CENSUS_DIVISIONS
    s = col(state)
    region = None
    division = None
    for reg, div, states in table:
        cond = s.isin(*states)
        region = F.when(cond, reg) if region is None else region.when(cond, reg)
        division = F.when(cond, div) if division is None else division.when(cond, div)
    return region.otherwise(lookups.CENSUS_DEFAULT), division.otherwise(lookups.CENSUS_DEFAULT)


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-', NULL parts as a placeholder."""
    parts = [F.coalesce(col(c).cast("string"), F.lit(lookups.SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def date_text(c: str | Column, null_text: str = "NULL") -> Column:
    return F.coalesce(F.date_format(col(c), "yyyy-MM-dd"), F.lit(null_text))


def strict_greatest(*cols: Column) -> Column:
    """GREATEST that is NULL when any input is NULL."""
    any_null = None
    for c in cols:
        any_null = c.isNull() if any_null is None else (any_null | c.isNull())
    return F.when(~any_null, F.greatest(*cols))


def strict_least(*cols: Column) -> Column:
    """LEAST that is NULL when any input is NULL."""
    any_null = None
    for c in cols:
        any_null = c.isNull() if any_null is None else (any_null | c.isNull())
    return F.when(~any_null, F.least(*cols))


def guarded_ratio(num: str | Column, den: str | Column) -> Column:
    """Numerator over denominator as double when the denominator is positive, else NULL."""
    n, d = col(num), col(den)
    return F.when(d > 0, n.cast("double") / d.cast("double"))


def flag(cond: Column) -> Column:
    """A boolean that is false when unknown."""
    return F.coalesce(cond, F.lit(False))


def round_half_away(c: Column, places: int = 2) -> Column:
    """Round a double half away from zero through an exact decimal."""
    return F.round(c.cast("decimal(38,10)"), places).cast("double")


def percent(part: Column, whole: Column, places: int = 2) -> Column:
    """100 x part / whole in exact decimal arithmetic, rounded half away from zero."""
    exact = (part.cast("decimal(20,0)") * 100) / whole.cast("decimal(20,0)")
    return F.when(whole > 0, F.round(exact, places).cast("double"))
