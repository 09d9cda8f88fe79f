"""Cleaning raw listing rows into numbers, and checking the typed catalog.

Two cleaners with different answers are offered side by side:

* the recipe (``clean_*``, ``clean_catalog``) keeps zeros and returns doubles;
* the migration (``migrate_numerics``, ``normalize_category``) strips every
  numeric column, casts to fixed decimals and turns zero into NULL.

Each parser reads the raw text, never another parser's output. All are single
narrow projections: no shuffle, whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions import parsing as P
from shelfscope.schema import LISTING_COLUMNS, RAW_NUMERIC_COLUMNS

_KEEP = ["file_name", "line_no"]


def clean_prices(raw: DataFrame) -> DataFrame:
    r = P.with_readings(raw, ["discounted_price", "actual_price"])
    return r.select(*_KEEP, F.col("_rec_discounted_price").alias("discounted_price"),
                    F.col("_rec_actual_price").alias("actual_price"))


def clean_discount(raw: DataFrame) -> DataFrame:
    r = P.with_readings(raw, ["discount_percentage"])
    return r.select(*_KEEP, F.col("_rec_discount_percentage").alias("discount_pct"))


def clean_rating(raw: DataFrame) -> DataFrame:
    return P.with_readings(raw, ["rating"]).select(*_KEEP, F.col("_rec_rating").alias("rating"))


def clean_rating_count(raw: DataFrame) -> DataFrame:
    return P.with_readings(raw, ["rating_count"]).select(*_KEEP, F.col("_rec_rating_count").alias("rating_count"))


def recipe_clean(raw: DataFrame) -> DataFrame:
    """The recipe applied to every numeric column present, other columns kept in table order;
    discount_pct takes the place of discount_percentage."""
    present = [c for c in RAW_NUMERIC_COLUMNS if c in raw.columns]
    r = P.with_readings(raw, present)
    out = []
    for c in raw.columns:
        if c == "discount_percentage":
            out.append(F.col(f"_rec_{c}").alias("discount_pct"))
        elif c in present:
            out.append(F.col(f"_rec_{c}").alias(c))
        else:
            out.append(F.col(c))
    return r.select(*out)


def clean_catalog(raw: DataFrame) -> DataFrame:
    """The whole recipe in one pass; no row dropped, text columns unchanged."""
    return recipe_clean(raw)


def migrate_numerics(raw: DataFrame) -> DataFrame:
    r = P.with_readings(raw)
    return r.select(
        *_KEEP,
        F.col("_mig_discounted_price").alias("discounted_price"),
        F.col("_mig_actual_price").alias("actual_price"),
        F.col("_mig_discount_percentage").alias("discount_pct"),
        F.col("_mig_rating").alias("rating"),
        F.col("_mig_rating_count").alias("rating_count"),
    )


def normalized_category():
    return F.coalesce(F.col("category"), F.lit(""))


def normalize_category(raw: DataFrame) -> DataFrame:
    """NULL category becomes ''; nothing is truncated, over-long values are flagged."""
    cat = normalized_category()
    return raw.select(*_KEEP, cat.alias("category"), (F.char_length(cat) > 255).alias("too_long"))


def migrate_listing(df: DataFrame, lead=(), tail=()) -> DataFrame:
    """The 16 listing columns as the migration stores them (catalog order), between the
    ``lead`` and ``tail`` columns: numbers stripped and cast with zero as NULL, NULL
    category made ''."""
    r = P.with_readings(df)
    out = []
    for c in LISTING_COLUMNS:
        if c == "discount_percentage":
            out.append(F.col(f"_mig_{c}").alias("discount_pct"))
        elif c in RAW_NUMERIC_COLUMNS:
            out.append(F.col(f"_mig_{c}").alias(c))
        elif c == "category":
            out.append(normalized_category().alias("category"))
        else:
            out.append(F.col(c))
    return r.select(*lead, *out, *tail)


def raw_numeric_profile(raw: DataFrame) -> DataFrame:
    """Per raw numeric column: NULL, blank, zero, parsed and unparsable counts, in one scan."""
    r = P.with_readings(raw)
    aggs = []
    for c in RAW_NUMERIC_COLUMNS:
        v = F.col(f"_mraw_{c}")
        present = F.col(c).isNotNull() & ~F.col(f"_blank_{c}")
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(F.col(f"_blank_{c}")).alias(f"{c}__empty"),
            F.count_if(present & (v == 0)).alias(f"{c}__zero"),
            F.count_if(present & (v != 0)).alias(f"{c}__parsed"),
            F.count_if(F.col(f"_bad_{c}")).alias(f"{c}__bad"),
        ]
    one = r.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__null").alias("null_values"),
            F.col(f"{c}__empty").alias("empty_values"),
            F.col(f"{c}__zero").alias("zero_values"),
            F.col(f"{c}__parsed").alias("parsed_values"),
            F.col(f"{c}__bad").alias("unparsable_values"),
        )
        for c in RAW_NUMERIC_COLUMNS
    ])
    return one.select(F.inline(rows))


def with_quarantine_reason(raw: DataFrame) -> DataFrame:
    """``raw`` plus ``reason``: the comma-joined names of the numeric columns the migration
    cannot read (NULL, blank and zero never count), NULL when there are none."""
    r = P.with_readings(raw)
    joined = F.concat_ws(",", *[F.when(F.col(f"_bad_{c}"), F.lit(c)) for c in RAW_NUMERIC_COLUMNS])
    return r.select(*raw.columns, F.nullif(joined, F.lit("")).alias("reason"))


def quarantine_raw_listings(raw: DataFrame) -> DataFrame:
    """Every raw row with whether it is quarantined and why."""
    flagged = with_quarantine_reason(raw)
    return flagged.select("file_name", "line_no", "review_id", F.col("reason").isNotNull().alias("quarantined"),
                          "reason")


def cleaner_disagreements(raw: DataFrame) -> DataFrame:
    """Raw values on which the recipe and the migration give different numbers.

    Raw texts are counted per column first (map-side combined), so each parser
    then runs once per distinct text instead of once per row.
    """
    stacked = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in RAW_NUMERIC_COLUMNS
    ])).alias("s")).select("s.*")
    distinct = stacked.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    r = P.with_rule_readings(distinct)
    rec, mig, rr = F.col("_rec"), F.col("_mig"), F.col("_rec_rounded")
    agree = (rr.isNull() & mig.isNull()) | (rr == mig)
    # The test reads only grouping keys, so Catalyst would push it below the
    # aggregate and parse every input row; tying it to the count keeps it above.
    differ = F.when(F.col("rows") > 0, ~F.coalesce(agree, F.lit(False))).otherwise(F.lit(False))
    return r.where(differ).select(
        "column_name", "raw_value", rec.alias("recipe_value"), mig.alias("migration_value"), "rows")


def catalog_violations(df: DataFrame) -> DataFrame:
    """Rows breaking each constraint of the catalog's table definition; seven rows, always."""
    one = df.agg(
        F.count_if(F.col("id").isNull()).alias("id_null"),
        (F.count("id") - F.count_distinct("id")).alias("id_repeated"),
        F.count_if(F.col("product_id").isNull()).alias("product_id_null"),
        F.count_if(F.col("product_name").isNull()).alias("product_name_null"),
        F.count_if(F.col("category").isNull()).alias("category_null"),
        F.count_if(F.char_length("product_id") > 20).alias("product_id_too_long"),
        F.count_if(F.char_length("category") > 255).alias("category_too_long"),
    )
    rules = ["id_null", "id_repeated", "product_id_null", "product_name_null", "category_null",
             "product_id_too_long", "category_too_long"]
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations")) for r in rules
    ])))


def load_summary(df: DataFrame) -> DataFrame:
    """Position, name and Spark type of every column, with the table's row count on each row."""
    fields = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    one = df.agg(F.count(F.lit(1)).alias("total_rows"))
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(pos).cast("int").alias("position"), F.lit(name).alias("column_name"),
                 F.lit(dtype).alias("data_type"), F.col("total_rows"))
        for pos, name, dtype in fields
    ])))
