"""Ingestion jobs: what to download, and landing archive members by category.

The store listing, the published manifest, the category catalog and the
ledger of extracted members are tables; deciding what is new is a join
(anti-join for pending downloads, left join for member status), so reruns
repeat nothing and no list ever passes through the driver.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions import iso_date, path_head, path_tail, strip_prefix
from airshed.operators.joins import all_prefixes
from airshed.session import ensure_checkpoint_dir, fresh_folder
from airshed.sources import archives as zips
from airshed.sources.listing import LANDING_PREFIX, landed_names, manifest_names, under_prefix
from airshed.sources.tables import read_table

# Where published archives are downloaded from.
SOURCE_BASE_URL = "https://files.example.org/airdata/"
# Top folder of the store; the next path segment names a category.
STORE_ROOT_PREFIX = "input/"


def _listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_objects")


# ----------------------------------------------------------------- listings

def file_listing(spark: SparkSession, root: str, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Stored objects under ``prefix``, recursively, with their size."""
    listed = under_prefix(_listing(spark, root), prefix, keep_marker=True)
    return listed.select(F.col("key").alias("path"), F.col("size").alias("length"))


FILE_LISTING_SQL = f"""
SELECT key AS path, size AS length FROM landed_objects WHERE starts_with(key, '{LANDING_PREFIX}')
"""


def prefix_filter(spark: SparkSession, root: str, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Stored keys under ``prefix`` except the folder marker itself."""
    return under_prefix(_listing(spark, root), prefix).select("key", "size")


PREFIX_FILTER_SQL = f"""
SELECT key, size FROM landed_objects
WHERE starts_with(key, '{LANDING_PREFIX}') AND key <> '{LANDING_PREFIX}'
"""


def strip_prefix_query(spark: SparkSession, root: str, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Every stored key with one leading ``prefix`` removed when present."""
    return _listing(spark, root).select("key", strip_prefix("key", prefix).alias("name"))


STRIP_PREFIX_SQL = f"""
SELECT key, CASE WHEN starts_with(key, '{LANDING_PREFIX}')
                 THEN substr(key, {len(LANDING_PREFIX) + 1}) ELSE key END AS name
FROM landed_objects
"""


def path_head_query(spark: SparkSession, root: str) -> DataFrame:
    """First path segment of every stored key."""
    return _listing(spark, root).select("key", path_head("key").alias("head"))


PATH_HEAD_SQL = "SELECT key, split_part(key, '/', 1) AS head FROM landed_objects"


def category_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Categories present in the store: distinct non-empty folders under input/."""
    heads = _listing(spark, root).select(
        path_head(strip_prefix("key", STORE_ROOT_PREFIX)).alias("category"))
    return heads.where(F.col("category") != "").distinct()


CATEGORY_DISCOVERY_SQL = f"""
SELECT DISTINCT split_part(CASE WHEN starts_with(key, '{STORE_ROOT_PREFIX}')
                                THEN substr(key, {len(STORE_ROOT_PREFIX) + 1}) ELSE key END,
                           '/', 1) AS category
FROM landed_objects WHERE category <> ''
"""


def manifest_scan(spark: SparkSession, root: str) -> DataFrame:
    """Published archive names, one per manifest row, as given."""
    return manifest_names(read_table(spark, root, "file_manifest"))


MANIFEST_SCAN_SQL = "SELECT file_name FROM file_manifest WHERE file_name IS NOT NULL"


def pending_files(spark: SparkSession, root: str, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Manifest names not yet landed (exact names; repeated rows kept)."""
    landed = landed_names(_listing(spark, root), prefix)
    manifest = manifest_names(read_table(spark, root, "file_manifest"))
    # Anti-join, not subtract: subtract would also collapse repeated names.
    return manifest.join(landed,
                         manifest["file_name"] == landed["name"], "left_anti")


_SQL_LANDED = f"""SELECT substr(key, {len(LANDING_PREFIX) + 1}) AS name FROM landed_objects
WHERE starts_with(key, '{LANDING_PREFIX}') AND key <> '{LANDING_PREFIX}'"""

PENDING_FILES_SQL = f"""
SELECT file_name FROM file_manifest m
WHERE file_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ({_SQL_LANDED}) l WHERE l.name = m.file_name)
"""


def ingest_plan(spark: SparkSession, root: str, prefix: str = LANDING_PREFIX,
                base_url: str = SOURCE_BASE_URL) -> DataFrame:
    """Work list of archives to download: source address and target key."""
    pending = pending_files(spark, root, prefix)
    return pending.select("file_name",
                          F.concat(F.lit(base_url), "file_name").alias("source_url"),
                          F.concat(F.lit(prefix), "file_name").alias("target_key"))


INGEST_PLAN_SQL = f"""
SELECT file_name, '{SOURCE_BASE_URL}' || file_name AS source_url,
       '{LANDING_PREFIX}' || file_name AS target_key
FROM ({PENDING_FILES_SQL})
"""


def write_ingest_plan(spark: SparkSession, root: str, target: str,
                      mode: str = "errorifexists") -> int:
    """Write the download work list as a Parquet table; return its row count."""
    plan = ingest_plan(spark, root)
    plan.write.mode(mode).parquet(target)
    return spark.read.parquet(target).count()


def archive_refresh_plan(spark: SparkSession, root: str, prefix: str = LANDING_PREFIX,
                         base_url: str = SOURCE_BASE_URL) -> DataFrame:
    """Landed archives that were published again since, with the members to replace.

    ``ingest_plan`` never fetches a landed name again, so an archive that is
    corrected after it landed stays outdated. The latest valid date of a repeated
    manifest name counts. An archive of which nothing was extracted has one row.
    """
    published = (read_table(spark, root, "file_manifest").groupBy("file_name")
                 .agg(F.max(iso_date("last_modified")).alias("published")))
    landed = under_prefix(_listing(spark, root), prefix).select(
        strip_prefix("key", prefix).alias("file_name"), F.to_date("last_modified").alias("landed"))
    outdated = landed.join(published, "file_name").where("published > landed")
    members = read_table(spark, root, "extracted_members").withColumnRenamed("archive", "file_name")
    return outdated.join(members, "file_name", "left").select(
        "file_name", "published", "landed", F.concat(F.lit(base_url), "file_name").alias("source_url"),
        F.concat(F.lit(prefix), "file_name").alias("target_key"), "category", "member")


ARCHIVE_REFRESH_PLAN_SQL = f"""
WITH p AS (SELECT file_name, max(CASE WHEN regexp_full_match(last_modified, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                                 THEN try_cast(last_modified AS DATE) END) AS published
           FROM file_manifest GROUP BY file_name),
l AS (SELECT substr(key, {len(LANDING_PREFIX) + 1}) AS file_name, CAST(last_modified AS DATE) AS landed
      FROM landed_objects WHERE starts_with(key, '{LANDING_PREFIX}') AND key <> '{LANDING_PREFIX}')
SELECT l.file_name, p.published, l.landed, '{SOURCE_BASE_URL}' || l.file_name AS source_url,
       '{LANDING_PREFIX}' || l.file_name AS target_key, m.category, m.member
FROM l JOIN p ON l.file_name = p.file_name AND p.published > l.landed
LEFT JOIN extracted_members m ON m.archive = l.file_name
"""


# ------------------------------------------------------------------ routing

def route_by_prefix(names: DataFrame, catalog: DataFrame, name_col: str = "name") -> DataFrame:
    """Pair each name with every catalog category whose prefix it starts with.

    Matching is case-sensitive. Every prefix of a name is exploded and joined
    on equality, so there is no nested-loop join; names matching no prefix
    give no row.
    """
    prefixes = names.select("*", all_prefixes(name_col, "_prefix"))
    cat = catalog.select(F.col("prefix").alias("_prefix"), "category")
    return prefixes.join(cat, "_prefix").drop("_prefix")


def category_route(spark: SparkSession, root: str, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Landed archive names with the categories their names route to."""
    names = landed_names(_listing(spark, root), prefix)
    routed = route_by_prefix(names, read_table(spark, root, "category_catalog"))
    return routed.select("name", "category")


CATEGORY_ROUTE_SQL = f"""
SELECT l.name, c.category FROM ({_SQL_LANDED}) l JOIN category_catalog c
  ON starts_with(l.name, c.prefix)
"""


def _routed_archives(spark: SparkSession, root: str) -> DataFrame:
    """Landed archive bytes tagged with each category their file name routes to."""
    blobs = read_table(spark, root, "archive_blobs").select(
        "path", "content", path_tail("path").alias("archive"))
    names = blobs.select("path", "archive")
    routed = route_by_prefix(names, read_table(spark, root, "category_catalog"), "archive")
    return routed


def _routed_members(spark: SparkSession, root: str) -> DataFrame:
    """(category, archive, member, path, facts) for every member of a routed archive.

    Only archives routed to some category are opened. Where several paths end in
    the same file name, a member comes from the first path in text order.
    """
    routed = _routed_archives(spark, root).select("category", "path").distinct()
    blobs = read_table(spark, root, "archive_blobs")
    facts = zips.member_facts(blobs.join(routed.select("path").distinct(), "path", "left_semi"))
    return (routed.join(facts, "path").groupBy("category", "archive", "member")
            .agg(F.min(F.struct("path", "header", "data_rows", "utf8")).alias("first"))
            .select("category", "archive", "member", "first.*"))


def member_status(spark: SparkSession, root: str) -> DataFrame:
    """Each member of each routed archive: 'present' in the ledger or 'new'."""
    members = _routed_members(spark, root).select("category", "archive", "member")
    ledger = (read_table(spark, root, "extracted_members")
              .select("category", "member").distinct().withColumn("_seen", F.lit(True)))
    joined = members.join(ledger, ["category", "member"], "left")
    return joined.select("category", "archive", "member",
                         F.when(F.col("_seen"), "present").otherwise("new").alias("status"))


def archive_ingest(spark: SparkSession, root: str) -> DataFrame:
    """New members to extract per category, with their data line counts."""
    members = _routed_members(spark, root)
    ledger = read_table(spark, root, "extracted_members").select("category", "member")
    new = members.join(ledger.distinct(), ["category", "member"], "left_anti")
    return new.select("category", "archive", "member", "data_rows")


def zip_member_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of every archive member, one row per field, by header name."""
    return zips.long_form(zips.member_lines(read_table(spark, root, "archive_blobs")))


def _facts_with_usual_header(spark: SparkSession, root: str) -> DataFrame:
    """Member facts with their granularity and the header most members of
    that granularity carry (NULL granularity for other archives)."""
    facts = zips.member_facts(read_table(spark, root, "archive_blobs")).withColumn(
        "granularity",
        F.when(F.col("archive").startswith("daily_") & ~F.col("archive").startswith("daily_aqi_"),
               "daily").when(F.col("archive").startswith("hourly_"), "hourly"))
    usual = (facts.where(F.col("granularity").isNotNull())
             .groupBy("granularity", "header").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("granularity")
             .agg(F.max_by("header", F.struct("n", F.array_join("header", ","))).alias("usual")))
    return facts.join(usual, "granularity", "left")


def csv_member_validation(spark: SparkSession, root: str) -> DataFrame:
    """Header and shape checks of every archive member before extraction.

    A member's header is compared, in order, with the header most members
    of the same granularity carry; members of other archives get NULL.
    """
    checked = _facts_with_usual_header(spark, root)
    return checked.select(
        "archive", "member",
        F.when(F.col("granularity").isNotNull(), F.col("header") == F.col("usual"))
        .alias("header_ok"),
        "data_rows", "crlf", "bom")


# ------------------------------------------------------------ landing (writes)

def category_sink(spark: SparkSession, root: str) -> DataFrame:
    """Long-form rows of the new members, written by category and read back.

    The rows land in a fresh folder under the session's checkpoint root.
    """
    target = fresh_folder(spark, "category_sink")
    land_new_members(spark, root, target)
    return spark.read.parquet(target).select(
        "category", "archive", "member", "line_no", "column", "value")


def new_member_rows(spark: SparkSession, root: str,
                    ledger: DataFrame | None = None) -> DataFrame:
    """Long-form rows of members not yet extracted, tagged with category.

    Members that are not UTF-8 are left out. Only archives with such members are parsed.
    """
    members = _routed_members(spark, root).where("utf8").select("category", "path", "member")
    if ledger is None:
        ledger = read_table(spark, root, "extracted_members")
    new = members.join(ledger.select("category", "member").distinct(),
                       ["category", "member"], "left_anti")
    blobs = read_table(spark, root, "archive_blobs").join(new.select("path").distinct(), "path", "left_semi")
    return zips.long_form(zips.member_lines(blobs).join(new, ["path", "member"]), "category")


def land_new_members(spark: SparkSession, root: str, landing: str,
                     ledger: DataFrame | None = None) -> None:
    """Write new members' rows partitioned by category, archive and member.

    Dynamic partition overwrite replaces only the member partitions being
    written, so landing the same member twice never duplicates its rows and
    other members of the category are untouched.
    """
    rows = new_member_rows(spark, root, ledger)
    (rows.select("category", "archive", "member", "line_no", "column", "value")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("category", "archive", "member").parquet(landing))


def _wide_rows(lines: DataFrame, columns: list[str]) -> DataFrame:
    """One row per line with a string column for each header name."""
    def field(name: str) -> F.Column:
        place = F.array_position("header", name).cast("int")
        return F.when(place > 0, F.get("fields", place - 1)).alias(name)
    return lines.select("category", "archive", "member", "line_no", *map(field, columns))


def ingest_archives(spark: SparkSession, root: str, landing: str, ledger_path: str,
                    quarantine_path: str) -> DataFrame:
    """Extract new archive members by category with a ledger that makes reruns safe.

    1. Members already in the ledger (by category and member name) are
       skipped; the ledger starts from the table ``extracted_members`` and
       lives as Parquet at ``ledger_path``, with a status per member.
    2. The other members' rows land under their category: one row per line,
       with a string column for each header name. Only archives that hold such
       members are read.
    3. Members that are not UTF-8, or whose column set differs from the usual
       header of their granularity, are listed at ``quarantine_path`` and do not
       land.
    4. Only then do all of them enter the ledger, as 'landed' or
       'quarantined'. A stop before that repeats the steps, which replace
       what they wrote for the same members.
    Returns the members handled in this run with their data line counts.
    """
    try:
        ledger = spark.read.parquet(ledger_path)
    except AnalysisException:
        ledger = read_table(spark, root, "extracted_members")
        (ledger.select("category", "archive", "member", F.lit("landed").alias("status"))
         .write.mode("overwrite").parquet(ledger_path))
        ledger = spark.read.parquet(ledger_path)
    members = _routed_members(spark, root)
    new = members.join(ledger.select("category", "member").distinct(),
                       ["category", "member"], "left_anti")
    # Rows land bound by header name, so only a different column set (a
    # missing, extra or renamed column) would be misread; order does not matter.
    checks = _facts_with_usual_header(spark, root).select(
        "path", "member",
        (F.array_sort("header") == F.array_sort("usual")).alias("header_ok"))
    with_checks = new.join(checks, ["path", "member"], "left").select(
        "category", "archive", "member", "path", "header", "data_rows",
        (F.col("utf8") & F.coalesce("header_ok", F.lit(True))).alias("header_ok"))
    # Cut lineage in the shared checkpoint folder: the member list is fixed
    # before anything is written, even if an executor is lost later.
    ensure_checkpoint_dir(spark)
    todo = with_checks.checkpoint(eager=True)
    good = todo.where("header_ok")
    columns = [r.name for r in good.select(F.explode("header").alias("name")).distinct()
               .orderBy("name").collect()]
    blobs = read_table(spark, root, "archive_blobs").join(good.select("path").distinct(), "path", "left_semi")
    lines = zips.member_lines(blobs).join(good.select("category", "path", "member"), ["path", "member"])
    by_member = ["category", "archive", "member"]
    (_wide_rows(lines, columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by_member).parquet(landing))
    (todo.where("not header_ok").select(*by_member, "data_rows")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by_member).parquet(quarantine_path))
    (todo.select(*by_member, F.when(F.col("header_ok"), "landed").otherwise("quarantined").alias("status"))
     .write.mode("append").parquet(ledger_path))
    return todo.select("category", "archive", "member", "data_rows", "header_ok")


# ------------------------------------------------------------ archive roll-up

# Table columns the roll-up reads, by the rule that turns a CSV header name
# into a column name (lower case, spaces to underscores, '1st' to 'first').
ROLLUP_COLUMNS = [
    "state_code", "county_code", "site_num", "parameter_code", "latitude", "longitude",
    "parameter_name", "date_local", "state_name", "county_name", "sample_measurement",
    "arithmetic_mean", "first_max_value",
]


def column_name(header_name: F.Column) -> F.Column:
    """Table column name of a CSV header name: '1st Max Value' -> 'first_max_value'."""
    lowered = F.lower(F.trim(header_name))
    return F.regexp_replace(F.regexp_replace(lowered, "^1st ", "first "), " +", "_")


def column_name_of(header_name: str) -> str:
    """The same rule for a header name known up front (file metadata)."""
    lowered = header_name.strip().lower()
    return re.sub(" +", "_", re.sub("^1st ", "first ", lowered))


def archive_readings(blobs: DataFrame, catalog: DataFrame,
                     columns: list[str] = ROLLUP_COLUMNS) -> DataFrame:
    """Readings straight from landed archives: one row per data line of every
    routed member, with ``category`` and the named columns as text.

    Fields are bound by the member's own header names, so members with the
    same columns in another order read the same; a column a member lacks,
    or an empty field, is NULL. Runs as one plan: scan, route, parse, project.
    """
    named = blobs.select("path", "content", path_tail("path").alias("archive"))
    routed = route_by_prefix(named.select("archive"), catalog, "archive")
    lines = zips.member_lines(named.join(routed.select("archive").distinct(), "archive",
                                         "left_semi"))
    names = F.transform("header", lambda h: column_name(h))
    bound = lines.select("archive", "member", "line_no", names.alias("names"), "fields")
    def field(c: str) -> F.Column:
        value = F.get(F.col("fields"), F.array_position(F.col("names"), c).cast("int") - 1)
        # As with Spark's CSV reader, an empty field reads as NULL.
        return F.when(value != "", value).alias(c)
    wide = bound.select("archive", *[field(c) for c in columns])
    return wide.join(routed, "archive").drop("archive")


def archive_rollup(spark: SparkSession, root: str) -> DataFrame:
    """County-day summaries of every category computed from the landed archives.

    The archive-to-summary path in one plan: route archives to categories,
    read members by header name, and roll each category up by its rule.
    """
    from airshed.operators.readings import rollup_all

    readings = archive_readings(read_table(spark, root, "archive_blobs"),
                                read_table(spark, root, "category_catalog"))
    hourly = readings.where(F.col("category").contains("hourly")
                            & ~F.col("category").contains("daily"))
    daily = readings.where(F.col("category").contains("daily"))
    return rollup_all(hourly, daily)
