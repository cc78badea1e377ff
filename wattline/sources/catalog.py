"""The site catalog, its metered series, and the landed export files they resolve to.

A catalog series is a site and measure whose ``files`` map holds a file id.  Its
export file is the smallest landed ``.csv`` name (byte order, any letter case
of the suffix) that contains the file id.  "Contains" is evaluated as an
equi-join: every file name is cut into its substrings of each catalog id length,
and those are joined to the ids, so matching scales with the number of files
and never pairs every file with every series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

K = ["site_id", "measure"]


def series_catalog(sites: DataFrame) -> DataFrame:
    """One row per site and ``files`` entry with a non-null file id, as stored."""
    return (
        sites.select("site_id", "site_order", F.explode("files").alias("measure", "file_id"))
        .where(F.col("file_id").isNotNull())
        .select("site_id", "measure", "file_id", "site_order")
    )


def landed_files(lines: DataFrame) -> DataFrame:
    """Distinct landed file names with their line counts."""
    return lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))


def is_csv_name(name) -> F.Column:
    return F.lower(name).endswith(".csv")


def _id_lengths(catalog: DataFrame) -> list[int]:
    # Distinct lengths of the catalog's file ids: a handful of small integers.
    return sorted(r[0] for r in catalog.select(F.length("file_id").alias("n")).distinct().collect())


def file_matches(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Every (catalog series, landed file name) pair where the name contains the id."""
    parts = []
    for n in _id_lengths(catalog):
        starts = F.sequence(F.lit(1), F.greatest(F.length("file_name") - n + 1, F.lit(1)))
        parts.append(
            files.select(
                "file_name",
                F.lit(n).alias("n"),
                F.explode(F.array_distinct(F.transform(starts, lambda p: F.substring("file_name", p, n)))).alias(
                    "token"
                ),
            ).where(F.length("token") == F.col("n"))
        )
    if not parts:
        return catalog.select(*K, "file_id", F.lit(None).cast("string").alias("file_name")).limit(0)
    tokens = parts[0]
    for p in parts[1:]:
        tokens = tokens.unionByName(p)
    ids = catalog.select(*K, "file_id", F.length("file_id").alias("n"))
    return ids.join(tokens, (ids.n == tokens.n) & (ids.file_id == tokens.token)).select(
        *K, "file_id", "file_name"
    )


def resolve_export_files(catalog: DataFrame, files: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """Per catalog series: the export file to read (smallest matching ``.csv`` name).

    ``found`` is false and ``file_name`` NULL when no landed file matches;
    ``candidates`` counts the matching ``.csv`` names.
    """
    m = file_matches(catalog, files) if matches is None else matches
    picks = m.where(is_csv_name(F.col("file_name"))).groupBy(*K).agg(
        F.min("file_name").alias("file_name"), F.count(F.lit(1)).alias("candidates")
    )
    return catalog.join(picks, K, "left").select(
        *K,
        "file_id",
        "file_name",
        F.col("file_name").isNotNull().alias("found"),
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
    )


def landing_file_inventory(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Every landed file with the catalog series whose id it contains, and whether it is used.

    Files matching no series get one row with NULL site and measure.
    """
    files = landed_files(lines)
    m = file_matches(catalog, files)
    resolved = resolve_export_files(catalog, files, m).where(F.col("found")).select(
        *K, F.col("file_name").alias("picked")
    )
    per_file = files.join(m.select(*K, "file_name"), "file_name", "left")
    return per_file.join(resolved, K, "left").select(
        "file_name",
        "site_id",
        "measure",
        F.col("lines").cast("bigint").alias("lines"),
        is_csv_name(F.col("file_name")).alias("is_csv"),
        F.coalesce(F.col("picked") == F.col("file_name"), F.lit(False)).alias("used"),
    )
