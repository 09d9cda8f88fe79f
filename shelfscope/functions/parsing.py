"""Parsers that turn displayed numbers (``₹1,39,900.50``, ``64%``, ``24,269``) into values.

Two cleaners exist side by side and give different answers on purpose:

* the *recipe* keeps zeros and parses to double / bigint;
* the *migration* strips every numeric column (rating too), casts to fixed
  decimals rounded half away from zero, and turns zero into NULL.

Every parser here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.schema import DISCOUNT_TYPE, PRICE_TYPE, RATING_TYPE

# Digits with at most one dot and at least one digit, after stripping.
_DIGITS_ONE_DOT = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"
# A plain decimal number: optional sign, digits with optional fraction (or a
# fraction alone), optional exponent. ASCII digits only.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Outer white space, tabs and line breaks included.
_OUTER_SPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"
_BLANK = r"^[ \t\n\r\f\x0B]*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_space(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def is_blank(c) -> Column:
    """True for empty or white-space-only text; NULL stays NULL."""
    return _col(c).rlike(_BLANK)


def digits_and_dots(c) -> Column:
    """Keep only ASCII digits and dots."""
    return F.regexp_replace(_col(c), r"[^0-9.]", "")


def only_digits(c) -> Column:
    """Keep only ASCII digits."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def _readable_digits(c) -> Column:
    """Stripped text when it has a digit and at most one dot, else NULL."""
    s = digits_and_dots(c)
    return F.when(s.rlike(_DIGITS_ONE_DOT), s)


# ---------------------------------------------------------------- recipe cleaner
def recipe_number(c) -> Column:
    """Recipe price / discount rule: digits and dots only, then a double (signs are lost)."""
    return _readable_digits(c).try_cast(T.DoubleType())


def recipe_rating(c) -> Column:
    """Recipe rating rule: the trimmed text as a double only when it is a plain number."""
    s = strip_outer_space(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast(T.DoubleType()))


def recipe_count(c) -> Column:
    """Recipe count rule: digits only, as bigint; nothing left or overflow gives NULL."""
    return F.nullif(only_digits(c), F.lit("")).try_cast(T.LongType())


# ------------------------------------------------------------- migration cleaner
def migration_decimal_raw(c, dtype: T.DecimalType) -> Column:
    """Stripped text cast to ``dtype`` (rounded half up), zero kept; unreadable or too large is NULL."""
    return _readable_digits(c).try_cast(dtype)


def migration_decimal(c, dtype: T.DecimalType) -> Column:
    """Migration rule for a decimal column: strip, cast with rounding, zero becomes NULL."""
    v = migration_decimal_raw(c, dtype)
    return F.when(v != 0, v)


def migration_count_raw(c) -> Column:
    return F.nullif(only_digits(c), F.lit("")).try_cast(T.LongType())


def migration_count(c) -> Column:
    """Migration rule for rating_count: digits only, bigint, zero becomes NULL."""
    v = migration_count_raw(c)
    return F.when(v != 0, v)


# Target type of each raw numeric column under the migration.
MIGRATION_TYPES = {
    "discounted_price": PRICE_TYPE,
    "actual_price": PRICE_TYPE,
    "discount_percentage": DISCOUNT_TYPE,
    "rating": RATING_TYPE,
    "rating_count": T.LongType(),
}


def migration_value_raw(name: str, c=None) -> Column:
    """The migration's reading of a raw column before zero is turned into NULL."""
    c = F.col(name) if c is None else c
    dtype = MIGRATION_TYPES[name]
    if isinstance(dtype, T.DecimalType):
        return migration_decimal_raw(c, dtype)
    return migration_count_raw(c)


def migration_value(name: str, c=None) -> Column:
    v = migration_value_raw(name, c)
    return F.when(v != 0, v)


def migration_unreadable(name: str, c=None) -> Column:
    """True when a raw value is present and not blank but the migration cannot read it."""
    c = F.col(name) if c is None else c
    return c.isNotNull() & ~is_blank(c) & migration_value_raw(name, c).isNull()


def recipe_value(name: str, c=None) -> Column:
    """The recipe cleaner's reading of a raw numeric column."""
    c = F.col(name) if c is None else c
    if name == "rating":
        return recipe_rating(c)
    if name == "rating_count":
        return recipe_count(c)
    return recipe_number(c)


def parse_number(c) -> Column:
    """Strict number text (no trimming) as double, else NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast(T.DoubleType()))


def parse_integer(c) -> Column:
    """Strict integer text (optional sign, ASCII digits) as bigint, else NULL (overflow too)."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(T.LongType()))


# ---------------------------------------------------------- staged readings
# Each reading strips the raw text once, checks the stripped text once and casts
# once. Written as successive projections, Catalyst keeps every stage computed a
# single time per row (it does not merge projections when that would repeat an
# expensive expression), where one nested expression would repeat the
# regular-expression work up to four times.

def with_readings(df: DataFrame, names=None) -> DataFrame:
    """``df`` plus helper columns for each raw numeric column ``c`` in ``names``:

    ``_rec_c``   the recipe's reading (double; bigint for rating_count),
    ``_mraw_c``  the migration's reading before zero becomes NULL,
    ``_mig_c``   the migration's reading,
    ``_blank_c`` true for empty or white-space-only text,
    ``_bad_c``   true when the text is present, not blank and unreadable by the migration.

    Helper columns nobody selects are pruned by the optimizer.
    """
    names = list(names or MIGRATION_TYPES)
    dec = [c for c in names if c != "rating_count"]
    stage1 = [digits_and_dots(c).alias(f"_dd_{c}") for c in dec]
    stage1 += [is_blank(c).alias(f"_blank_{c}") for c in names]
    if "rating_count" in names:
        stage1.append(F.nullif(only_digits("rating_count"), F.lit("")).alias("_dg_rating_count"))
    if "rating" in names:
        stage1.append(strip_outer_space("rating").alias("_tr_rating"))
    s1 = df.select("*", *stage1)

    stage2 = [F.when(F.col(f"_dd_{c}").rlike(_DIGITS_ONE_DOT), F.col(f"_dd_{c}")).alias(f"_num_{c}") for c in dec]
    if "rating" in names:
        stage2.append(F.when(F.col("_tr_rating").rlike(NUMBER_PATTERN), F.col("_tr_rating")).alias("_plain_rating"))
    if "rating_count" in names:
        stage2.append(F.col("_dg_rating_count").try_cast(T.LongType()).alias("_mraw_rating_count"))
    s2 = s1.select("*", *stage2)

    stage3 = [F.col(f"_num_{c}").try_cast(MIGRATION_TYPES[c]).alias(f"_mraw_{c}") for c in dec]
    stage3 += [F.col(f"_num_{c}").try_cast(T.DoubleType()).alias(f"_rec_{c}") for c in dec if c != "rating"]
    if "rating" in names:
        stage3.append(F.col("_plain_rating").try_cast(T.DoubleType()).alias("_rec_rating"))
    if "rating_count" in names:
        stage3.append(F.col("_mraw_rating_count").alias("_rec_rating_count"))
    s3 = s2.select("*", *stage3)

    stage4 = []
    for c in names:
        m = F.col(f"_mraw_{c}")
        stage4.append(F.when(m != 0, m).alias(f"_mig_{c}"))
        stage4.append((F.col(c).isNotNull() & ~F.col(f"_blank_{c}") & m.isNull()).alias(f"_bad_{c}"))
    return s3.select("*", *stage4)


def with_rule_readings(df: DataFrame, value: str = "raw_value", rule: str = "column_name") -> DataFrame:
    """For rows holding one raw ``value`` and the name of its ``rule`` (a raw numeric column
    name), add ``_rec`` and ``_mig`` (the recipe's and the migration's readings, as double)
    and ``_rec_rounded`` (the recipe's reading rounded half up to the migration's scale)."""
    v = F.col(value)
    s1 = df.select("*", digits_and_dots(v).alias("_dd"), F.nullif(only_digits(v), F.lit("")).alias("_dg"),
                   strip_outer_space(v).alias("_tr"))
    s2 = s1.select("*", F.when(F.col("_dd").rlike(_DIGITS_ONE_DOT), F.col("_dd")).alias("_num"),
                   F.when(F.col("_tr").rlike(NUMBER_PATTERN), F.col("_tr")).alias("_plain"),
                   F.col("_dg").try_cast(T.LongType()).alias("_int"))
    r = F.col(rule)
    recipe = (
        F.when(r == "rating", F.col("_plain").try_cast(T.DoubleType()))
        .when(r == "rating_count", F.col("_int").cast(T.DoubleType()))
        .otherwise(F.col("_num").try_cast(T.DoubleType()))
    )
    migration = F.when(r == "rating_count", F.col("_int").cast(T.DoubleType()))
    for name, dtype in MIGRATION_TYPES.items():
        if name != "rating_count":
            migration = migration.when(r == name, F.col("_num").try_cast(dtype).cast(T.DoubleType()))
    s3 = s2.select("*", recipe.alias("_rec"), migration.alias("_mraw"))
    rounded = F.col("_rec")
    for name, dtype in MIGRATION_TYPES.items():
        if name != "rating_count":
            rounded = F.when(r == name, F.round(F.col("_rec"), dtype.scale)).otherwise(rounded)
    return s3.select("*", F.when(F.col("_mraw") != 0, F.col("_mraw")).alias("_mig"), rounded.alias("_rec_rounded"))
