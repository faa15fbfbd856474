"""Cleaning, projections and scalar features.

Fitted statistics (a mean to impute, a valid range) are single numbers: they are
computed with one aggregate and applied as literals, the way MLlib's ``Imputer``
works, so applying them is a narrow projection with no join.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from sparkrec.operators.ratings import current_ratings, feedback_kind


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


# ---------------------------------------------------------------- rating feed

def clean_ratings(events: DataFrame, members: DataFrame, catalog: DataFrame,
                  user: str = "user_id", item: str = "item_id") -> tuple[DataFrame, DataFrame]:
    """(cleaned current ratings of known entities, rejected raw rows with a reason)."""
    known_u = members.select(F.col(user).alias("user_id")).where(F.col("user_id").isNotNull()) \
        .distinct().withColumn("_ku", F.lit(True))
    known_i = catalog.select(F.col(item).alias("item_id")).where(F.col("item_id").isNotNull()) \
        .distinct().withColumn("_ki", F.lit(True))
    ev = (events.join(known_u, "user_id", "left").join(known_i, "item_id", "left"))
    reason = (F.when(F.col("rating").isNull(), F.lit("null_rating"))
               .when(F.col("_ku").isNull(), F.lit("unknown_user"))
               .when(F.col("_ki").isNull(), F.lit("unknown_item")))
    tagged = ev.withColumn("reason", reason)
    rejected = tagged.where(F.col("reason").isNotNull()).drop("_ku", "_ki")
    good = tagged.where(F.col("reason").isNull()).drop("_ku", "_ki", "reason")
    cur = current_ratings(good)
    clean = cur.select("user_id", "item_id", "rating", "ts", feedback_kind("rating").alias("feedback"))
    return clean, rejected


# ---------------------------------------------------------------- generic cleaning

def clean_lines(df: DataFrame, col: str = "value") -> DataFrame:
    """Trim; ', ' becomes ','; drop blank or comma-free lines; strip a final dot."""
    v = F.regexp_replace(F.trim(F.col(col)), ", ", ",")
    v = F.regexp_replace(v, r"\.$", "")
    out = df.withColumn(col, v)
    return out.where((F.length(col) > 0) & F.col(col).contains(","))


def patch_records(df: DataFrame, fixes: DataFrame, key: str) -> DataFrame:
    """Overwrite cells of ``df`` with non-null cells of ``fixes`` matched by ``key``."""
    cols = [c for c in fixes.columns if c != key]
    f = fixes.select(key, *[F.col(c).alias(f"_fix_{c}") for c in cols])
    j = df.join(f, key, "left")
    for c in cols:
        j = j.withColumn(c, F.coalesce(F.col(f"_fix_{c}"), F.col(c))).drop(f"_fix_{c}")
    return j.select(*df.columns)


def null_invalid(col, lo=None, hi=None, invalid: Sequence = ()) -> Column:
    """The value when it parses and lies in [lo, hi] and is not listed as invalid, else null."""
    c = _c(col)
    number = c.try_cast("double")
    ok = c.isNotNull()
    if lo is not None:
        ok = ok & (number >= lo)
    if hi is not None:
        ok = ok & (number <= hi)
    for v in invalid:
        ok = ok & ((c if isinstance(v, str) else number) != v)
    return F.when(ok, c)


def impute_mean(df: DataFrame, col: str, valid: Column, mode: str = "truncate",
                flag: str | None = None) -> DataFrame:
    """Replace values failing ``valid`` by the mean of the valid ones.

    ``mode='truncate'`` truncates the mean toward zero, ``'round_even'`` rounds
    it half to even.  ``flag`` names a boolean column marking imputed rows.
    """
    mean = df.where(valid).agg(F.avg(col)).first()[0]
    if mean is None:
        fill = F.lit(None)
    elif mode == "truncate":
        fill = F.lit(int(mean))
    elif mode == "round_even":
        fill = F.bround(F.lit(float(mean)), 0)
    else:
        fill = F.lit(float(mean))
    dtype = dict(df.dtypes)[col]
    out = df
    if flag:
        out = out.withColumn(flag, ~F.coalesce(valid, F.lit(False)))
    return out.withColumn(col, F.when(valid, F.col(col)).otherwise(fill).cast(dtype))


def impute_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls per column with a constant ('-1' for categories, 0 for numbers)."""
    return df.fillna(dict(values))


def missing_count(cols: Sequence[str], sentinel=None, empty_is_missing: bool = False) -> Column:
    """Number of missing cells among ``cols`` (null, the sentinel, or '' if asked)."""
    terms = []
    for c in cols:
        cond = F.col(c).isNull()
        if sentinel is not None:
            cond = cond | (F.col(c) == F.lit(sentinel))
        if empty_is_missing:
            cond = cond | (F.col(c) == F.lit(""))
        terms.append(F.when(cond, 1).otherwise(0))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")


def product_features(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Add ``a_x_b`` = a * b for each pair of numeric columns."""
    for a, b in pairs:
        df = df.withColumn(f"{a}_x_{b}", F.col(a) * F.col(b))
    return df


def hour_of_day(col) -> Column:
    """Hour 0..23: ``hour`` for timestamps, the last two digits for packed integers (YYMMDDHH)."""
    c = _c(col)
    packed = F.pmod(c.cast("long"), F.lit(100)).cast("int")
    return F.when(F.typeof(c).startswith("timestamp"), F.hour(c.cast("timestamp"))).otherwise(packed)


def leaf_category(col) -> Column:
    """Last element of the last category path; null for no path or an empty last path."""
    c = _c(col)
    return F.try_element_at(F.try_element_at(c, F.lit(-1)), F.lit(-1))


def split_genres(col, sep: str = "|", none_value: str = "(no genres listed)") -> Column:
    """Genre list from a pipe-joined string; the 'none' marker gives an empty list."""
    c = _c(col)
    parts = F.split(c, re.escape(sep), -1)
    return F.when(c.isNull() | (c == none_value), F.array().cast("array<string>")) \
        .otherwise(F.filter(parts, lambda g: (g != F.lit("")) & (g != F.lit(none_value))))


def dominant_category(items: DataFrame, id_col: str = "item_id", col: str = "genres",
                      sep: str = "|") -> DataFrame:
    """Keep each item's most frequent category across the table; the first listed wins ties."""
    exploded = items.select(id_col, F.posexplode(split_genres(col, sep)).alias("pos", "genre"))
    exploded = exploded.groupBy(id_col, "genre").agg(F.min("pos").alias("pos"))
    counts = exploded.groupBy("genre").agg(F.countDistinct(id_col).alias("cnt"))
    best = (exploded.join(counts, "genre")
                    .groupBy(id_col)
                    .agg(F.max_by("genre", F.struct(F.col("cnt"), -F.col("pos"))).alias("genre")))
    return items.select(id_col).join(best, id_col, "left")


def normalize_text(col, keep_class: str = r"\x{4E00}-\x{9FA5}") -> Column:
    """Remove full-width bracketed spans, keep only characters of ``keep_class``,
    and split into single characters."""
    c = F.regexp_replace(_c(col), r"（[^）]*）", "")
    c = F.regexp_replace(c, f"[^{keep_class}]", "")
    return F.filter(F.split(c, ""), lambda ch: ch != F.lit(""))


# ---------------------------------------------------------------- text

@pandas_udf(StringType())
def nfc_trim_lower(s: pd.Series) -> pd.Series:
    """Unicode NFC, surrounding white space removed, lower-cased."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower())


def normalize_tag(col) -> Column:
    """Normalised tag, or null when nothing is left."""
    t = nfc_trim_lower(_c(col))
    return F.when(F.length(t) > 0, t)


# ---------------------------------------------------------------- entity tables

def clean_members(members: DataFrame, age_lo: int = 5, age_hi: int = 90) -> DataFrame:
    """Normalised gender, imputed age, five-digit zip and country of each member."""
    g = F.upper(F.trim(F.col("gender")))
    gender = F.when(g.isin("F", "M"), g)
    zip5 = F.regexp_extract(F.trim(F.col("zip_code")), r"^([0-9]{5})", 1)
    loc = F.col("location")
    tail = F.lower(F.trim(F.substring_index(loc, ",", -1)))
    country = F.when(F.instr(loc, ",") > 0, F.when((tail != "") & (tail != "n/a"), tail))
    valid_age = F.col("age").isNotNull() & (F.col("age") >= age_lo) & (F.col("age") <= age_hi)
    base = members.select("user_id", gender.alias("gender"), "age",
                          F.when(zip5 != "", zip5).alias("zip5"), country.alias("country"))
    out = impute_mean(base, "age", valid_age, mode="truncate", flag="age_imputed")
    return out.select("user_id", "gender", F.col("age").cast("int"), "age_imputed", "zip5", "country")


def clean_catalog_years(catalog: DataFrame, max_year: int = 2006) -> DataFrame:
    """Publication years of 0, after ``max_year`` or null take the mean valid year,
    rounded half to even."""
    valid = F.col("pub_year").isNotNull() & (F.col("pub_year") != 0) & (F.col("pub_year") <= max_year)
    out = impute_mean(catalog.select("item_id", "pub_year"), "pub_year", valid,
                      mode="round_even", flag="year_imputed")
    return out.select("item_id", F.col("pub_year").cast("int"), "year_imputed")


def trim_unknown(col, unknown: str = "?") -> Column:
    """Trimmed string; the unknown marker becomes null."""
    t = F.trim(_c(col))
    return F.when(t != unknown, t)


def encode_labels(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add integer 0/1 label columns from boolean expressions."""
    for name, cond in rules.items():
        df = df.withColumn(name, F.when(cond, 1).otherwise(0).cast("int"))
    return df


def to_signed(col) -> Column:
    """0/1 label as -1/+1."""
    return F.when(_c(col) > 0, 1).otherwise(-1)
