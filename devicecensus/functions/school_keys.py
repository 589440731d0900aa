"""Rule chains that reduce each source's school names to one join key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from devicecensus.functions import rules
from devicecensus.functions.text import (
    KEY_PAD,
    sql_array,
    contains_any,
    cut_from_any,
    delete_tokens,
    recode_values,
    replace_literal,
    trim_chars,
)


def inventory_display_name(location: Column) -> Column:
    """Inventory site name to the display school name used to group reports."""
    name = F.lower(location)
    for old, new in rules.INVENTORY_LEVEL_EXPANSIONS:
        name = replace_literal(name, old, new)
    return recode_values(name, rules.INVENTORY_NAME_ALIASES)


def inventory_key(display_name: Column) -> Column:
    """Display school name to the inventory join key."""
    key = delete_tokens(display_name, rules.LEVEL_PHRASES)
    key = replace_literal(key, *rules.FRANCIS_STEVENS_FIX)
    key = cut_from_any(key, rules.CUT_CHARS, rules.INVENTORY_KEY_TOKENS)
    return trim_chars(key, KEY_PAD)


def enrollment_key(school_name: Column) -> Column:
    """Enrollment audit school name to its join key."""
    key = delete_tokens(F.lower(school_name), rules.LEVEL_PHRASES)
    key = replace_literal(key, *rules.FRANCIS_STEVENS_FIX)
    key = cut_from_any(key, rules.CUT_CHARS)
    key = delete_tokens(key, rules.ENROLLMENT_KEY_TOKENS)
    return trim_chars(key, KEY_PAD)


def budget_key(school_name: Column) -> Column:
    """Budget school name to its join key."""
    key = delete_tokens(F.lower(school_name), rules.BUDGET_KEY_TOKENS)
    key = replace_literal(key, *rules.FRANCIS_STEVENS_FIX)
    key = cut_from_any(key, rules.CUT_CHARS)
    for old, new in rules.BUDGET_KEY_REPLACEMENTS:
        key = replace_literal(key, old, new)
    return trim_chars(key, KEY_PAD)


def staff_key(department_name: Column) -> Column:
    """Staff department name to its school key (aliases before the trim)."""
    key = delete_tokens(F.lower(department_name), rules.STAFF_KEY_TOKENS)
    key = recode_values(key, rules.STAFF_ALIASES)
    return trim_chars(key, KEY_PAD)


def level_guess(location: Column) -> Column:
    """School level guessed from the lower-cased site name; never NULL."""
    lowered = F.lower(location)
    expr = None
    for level, tokens in rules.LEVEL_PATTERNS:
        test = contains_any(lowered, tokens)
        expr = F.when(test, level) if expr is None else expr.when(test, level)
    return expr.otherwise(rules.LEVEL_DEFAULT)


def building_year(key: str) -> Column:
    """Year of the first building pattern contained in column ``key``, else NULL.

    The patterns and years are two constant arrays; the position of the
    first pattern the key contains picks the year.  Written as one SQL
    expression with a fixed lambda variable, so the same call always gives
    the same plan (and a cached lookup built from it is found again).
    """
    patterns = sql_array([pattern for pattern, _ in rules.BUILDING_YEARS])
    years = sql_array([year for _, year in rules.BUILDING_YEARS])
    first = f"array_position(transform({patterns}, p -> coalesce(contains(`{key}`, p), false)), true)"
    return F.expr(f"CAST(CASE WHEN {first} > 0 THEN element_at({years}, CAST({first} AS INT)) END AS INT)")


def classroom_flag(room: Column) -> Column:
    """0 when the room names an office, storage or similar space, else 1."""
    return F.when(contains_any(F.upper(room), rules.NON_CLASSROOM_KEYWORDS), 0).otherwise(1).cast("int")


def asset_group(asset_type: Column) -> Column:
    """Every type containing LAPTOP (case-sensitive) is one LAPTOP group."""
    return F.when(F.coalesce(asset_type.contains("LAPTOP"), F.lit(False)), F.lit("LAPTOP")).otherwise(asset_type)


def asset_class(group: Column) -> Column:
    """Report class of a device group, NULL for groups outside the five."""
    expr = None
    for grp, cls in rules.ASSET_CLASSES.items():
        test = group == F.lit(grp)
        expr = F.when(test, cls) if expr is None else expr.when(test, cls)
    return expr


def is_excluded_site(key: Column) -> Column:
    """True for non-school sites; a NULL key is not excluded."""
    return F.coalesce(key.isin(rules.EXCLUDED_SITE_KEYS), F.lit(False))
