"""One agreed name for every spelling of a category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode white space, as in "any white space" of a text field.
_SPACES = r"[\s\u0085\p{Z}]+"


def tidy(text: Column) -> Column:
    """Without outer white space, each inner run of white space as one space."""
    return F.btrim(F.regexp_replace(text, _SPACES, " "))


def category_map(spellings: DataFrame, names: DataFrame) -> DataFrame:
    """The agreed name of each spelling: ``spelling``, ``canonical`` and ``uses``.

    ``spellings`` has one row per use of a ``category``; null and blank ones
    are left out. ``names`` lists the names in use (``name``) with the agreed
    one (``category``). Spellings match if they are equal but for case and
    white space. A spelling without a listed name takes the tidied spelling
    that is used most among those that match it. Where several qualify, the
    first in code-point order counts.
    """
    used = spellings.select(F.col("category").alias("spelling")).where(tidy(F.col("category")) != "")
    # Only distinct spellings go on, however often each is used.
    used = used.groupBy("spelling").agg(F.count("*").alias("uses")).withColumn("_tidy", tidy(F.col("spelling")))
    used = used.withColumn("_key", F.lower("_tidy"))
    listed = names.groupBy(F.lower(tidy(F.col("name"))).alias("_key")).agg(F.min("category").alias("_listed"))
    per_name = used.groupBy("_key", "_tidy").agg(F.sum("uses").alias("_n"))
    common = per_name.groupBy("_key").agg(F.min_by("_tidy", F.struct(-F.col("_n"), "_tidy")).alias("_common"))
    return (
        used.join(common, "_key").join(listed, "_key", "left")
        .select("spelling", F.coalesce("_listed", "_common").alias("canonical"), "uses")
    )
