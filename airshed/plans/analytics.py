"""Analyses over readings and fires: components, sketches, revisions, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions import doy_to_date, fips, iso_date, to_float
from airshed.functions.codes import NOT_AVAILABLE
from airshed.operators import geo
from airshed.operators.fires import latest_per_key
from airshed.operators.graph import connected_components
from airshed.plans import air, fires
from airshed.plans.air import PM25_CODE
from airshed.sources.sinks import write_checked
from airshed.sources.tables import read_table

# Fire complexes: fires within this many degrees of latitude and of
# longitude, and this many days of each other, burn as one complex.
COMPLEX_DEGREES = 0.05
COMPLEX_DAYS = 3

# Natural key of an hourly sample.
SAMPLE_KEY = ["state_code", "county_code", "site_num", "parameter_code", "poc",
              "date_local", "time_local"]


# --------------------------------------------------------------- complexes

def fire_links(points: DataFrame, degrees: float = COMPLEX_DEGREES,
               days: int = COMPLEX_DAYS) -> DataFrame:
    """Pairs of fires close in space and time, as (src, dst) fire ids.

    ``points`` has fod_id, lat, lon and day (days since epoch). Fires are
    placed in grid cells of ``degrees`` x ``degrees`` x (days + 1) days; any
    two fires of one cell are linked, so a cell is wired as a star around
    its smallest id instead of as all pairs. Fires of neighbouring cells are
    matched through an equi-join on the cell and checked exactly, and each
    pair of linked cells contributes a single edge.
    """
    span = days + 1
    cells = points.select(
        "fod_id", "lat", "lon", "day",
        F.floor(F.col("lat") / degrees).alias("cy"), F.floor(F.col("lon") / degrees).alias("cx"),
        F.floor(F.col("day") / span).alias("ct"))
    # One fire stands for all at the same place and day when cells are compared.
    places = cells.groupBy("lat", "lon", "day", "cy", "cx", "ct").agg(F.min("fod_id").alias("fod_id"))
    leaders = cells.groupBy("cy", "cx", "ct").agg(F.min("fod_id").alias("leader"))
    star = (cells.join(leaders, ["cy", "cx", "ct"])
            .where(F.col("fod_id") != F.col("leader"))
            .select(F.col("fod_id").alias("src"), F.col("leader").alias("dst")))
    offsets = F.array(*[F.struct(F.lit(a).alias("dy"), F.lit(b).alias("dx"), F.lit(c).alias("dt"))
                        for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)
                        if (a, b, c) > (0, 0, 0)])
    probes = places.select(
        F.col("fod_id").alias("a_id"), F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"),
        F.col("day").alias("a_day"), F.explode(offsets).alias("o"),
        F.col("cy").alias("hy"), F.col("cx").alias("hx"), F.col("ct").alias("ht")).select(
        "a_id", "a_lat", "a_lon", "a_day", "hy", "hx", "ht",
        (F.col("hy") + F.col("o.dy")).alias("cy"), (F.col("hx") + F.col("o.dx")).alias("cx"),
        (F.col("ht") + F.col("o.dt")).alias("ct"))
    near = probes.join(places, ["cy", "cx", "ct"]).where(
        (F.abs(F.col("a_lat") - F.col("lat")) <= degrees)
        & (F.abs(F.col("a_lon") - F.col("lon")) <= degrees)
        & (F.abs(F.col("a_day") - F.col("day")) <= days))
    # Every cell is a clique tied to its leader, so one link per pair of
    # linked cells connects them; the exact-checked pairs of two dense cells
    # shrink to one edge (partially on the map side) before the components.
    cross = (near.groupBy("hy", "hx", "ht", "cy", "cx", "ct")
             .agg(F.min("a_id").alias("src"), F.min("fod_id").alias("dst"))
             .select("src", "dst"))
    return star.unionByName(cross)


def fire_complexes(spark: SparkSession, root: str) -> DataFrame:
    """Fires merged into complexes of nearby, near-simultaneous fires."""
    current = fires.fire_report_upsert(spark, root)
    start = doy_to_date("fire_year", "discovery_doy")
    pts = (current.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                         & F.col("fire_year").isNotNull() & (start != NOT_AVAILABLE))
           .select("fod_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                   F.unix_date(F.to_date(start)).alias("day"), "fire_size"))
    links = fire_links(pts)
    comps = connected_components(pts.select(F.col("fod_id").alias("node")), links)
    sized = pts.join(comps, pts["fod_id"] == comps["node"]).select(
        "fod_id", F.col("component").alias("complex_id"), "fire_size")
    totals = sized.groupBy("complex_id").agg(F.count(F.lit(1)).alias("complex_size"),
                                             F.sum("fire_size").alias("complex_acres"))
    return sized.join(totals, "complex_id").select(
        "fod_id", "complex_id", "complex_size", "complex_acres")


# ----------------------------------------------------------------- episodes

def smoke_nodes(summary: DataFrame, threshold: float = air.HIGH_PM25) -> DataFrame:
    """PM2.5 county-days above ``threshold``, once each, with a node id that
    sorts like (date, county): 'YYYY-MM-DD/FIPS'."""
    days = (summary.where((F.col("PCODE") == PM25_CODE) & (F.col("MEAN") > threshold))
            .select("STCOUNTYFP", iso_date("RECORD_DATE").alias("RECORD_DATE"))
            .where(F.col("RECORD_DATE").isNotNull()).distinct())
    return days.withColumn("node", F.concat_ws("/", F.date_format("RECORD_DATE", "yyyy-MM-dd"),
                                                "STCOUNTYFP"))


def smoke_episodes(nodes: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Episodes: components of smoke county-days joined by shared borders on
    the same day or by the same county on consecutive days."""
    a = nodes.alias("a")
    b = nodes.alias("b")
    pairs = adjacency.select(F.col("county_a"), F.col("county_b"))
    same_day = (a.join(pairs, F.col("a.STCOUNTYFP") == F.col("county_a"))
                .join(b, (F.col("b.STCOUNTYFP") == F.col("county_b"))
                      & (F.col("b.RECORD_DATE") == F.col("a.RECORD_DATE")))
                .select(F.col("a.node").alias("src"), F.col("b.node").alias("dst")))
    next_day = (a.join(b, (F.col("a.STCOUNTYFP") == F.col("b.STCOUNTYFP"))
                       & (F.col("b.RECORD_DATE") == F.date_add(F.col("a.RECORD_DATE"), 1)))
                .select(F.col("a.node").alias("src"), F.col("b.node").alias("dst")))
    comps = connected_components(nodes.select("node"), same_day.unionByName(next_day))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    labelled = nodes.join(comps, "node").join(sizes, "component")
    return labelled.select("STCOUNTYFP", "RECORD_DATE", F.col("component").alias("episode"),
                           "size")


def smoke_episode_regions(spark: SparkSession, root: str) -> DataFrame:
    """Smoke county-days grouped into episodes across borders and days."""
    nodes = smoke_nodes(air.aq_hourly_rollup(spark, root))
    adjacency = geo.county_adjacency(read_table(spark, root, "county_shapes"))
    return smoke_episodes(nodes, adjacency)


# ------------------------------------------------------------ approximations

def approx_site_reach(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct monitoring sites per parameter and year.

    HyperLogLog++ with 1% relative standard deviation. The site triple is
    hashed together with its NULL flags, so a NULL part stays distinct from
    any text and NULLs in different positions stay apart.
    """
    cols = ["parameter_code", "date_local", "state_code", "county_code", "site_num"]
    rows = (read_table(spark, root, "hourly_samples").select(*cols)
            .unionByName(read_table(spark, root, "daily_summaries").select(*cols)))
    parts = ["state_code", "county_code", "site_num"]
    site = F.xxhash64(*parts, *[F.col(c).isNull() for c in parts])
    return (rows.withColumn("year", F.year(iso_date("date_local")))
            .where(F.col("year").isNotNull())
            .groupBy("parameter_code", "year")
            .agg(F.approx_count_distinct(site, rsd=0.01).alias("sites")))


APPROX_SITE_REACH_EXACT_SQL = """
WITH r AS (SELECT parameter_code, date_local, state_code, county_code, site_num FROM hourly_samples
           UNION ALL
           SELECT parameter_code, date_local, state_code, county_code, site_num FROM daily_summaries)
SELECT parameter_code, CAST(year(TRY_CAST(date_local AS DATE)) AS INTEGER) AS year,
       count(DISTINCT [state_code, county_code, site_num]::VARCHAR) AS sites
FROM r WHERE regexp_full_match(date_local, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND TRY_CAST(date_local AS DATE) IS NOT NULL
GROUP BY 1, 2
"""


def pm25_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 98th percentile of hourly PM2.5 per county and year.

    Greenwald-Khanna summaries with relative rank error 1/1000 merge across
    tasks, so a county holding many samples never gathers them in one place.
    """
    samples = read_table(spark, root, "hourly_samples").where(F.col("parameter_code") == PM25_CODE)
    values = samples.select(fips("state_code", "county_code").alias("STCOUNTYFP"),
                            F.year(iso_date("date_local")).alias("year"),
                            to_float("sample_measurement").alias("v"))
    values = values.where(F.col("year").isNotNull() & F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.5, 0.98], 1000)
    return (values.groupBy("STCOUNTYFP", "year")
            .agg(F.count("v").alias("n"), q.alias("q"))
            .select("STCOUNTYFP", "year", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p98")))


def heavy_reporting_sites(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Sites holding at least ``min_share`` of all hourly samples, with their rows.

    Rows are counted on the map side first, so what follows handles one row per
    site.
    """
    sites = (read_table(spark, root, "hourly_samples")
             .groupBy("state_code", "county_code", "site_num").agg(F.count(F.lit(1)).alias("rows")))
    total = F.sum("rows").over(Window.partitionBy())
    return (sites.withColumn("total", total).where(F.col("rows") >= F.lit(min_share) * F.col("total"))
            .drop("total"))


# ------------------------------------------------------- revisions and checks

def hourly_latest_revision(spark: SparkSession, root: str) -> DataFrame:
    """One current row per sample key: the latest landed revision."""
    return latest_per_key(read_table(spark, root, "hourly_samples"), SAMPLE_KEY, ["landed_at"])


HOURLY_LATEST_REVISION_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {', '.join(SAMPLE_KEY)} ORDER BY landed_at DESC) AS rn
  FROM hourly_samples) WHERE rn = 1
"""


def upsert_latest(current: DataFrame, updates: DataFrame, keys: list[str],
                  order: str) -> DataFrame:
    """Merge ``updates`` into ``current``: latest row per key wins.

    Applying batches in any order or split gives the same table, and
    applying a batch twice changes nothing.
    """
    return latest_per_key(current.unionByName(updates), keys, [order])


def merge_into_table(spark: SparkSession, current_path: str | None, updates: DataFrame,
                     keys: list[str], order: str, target: str) -> str:
    """Upsert a batch into a current-record table keyed by ``keys``.

    The merged table is written to ``target`` (a new version folder) rather
    than over the table being read; readers switch to it afterwards.
    """
    if current_path:
        merged = upsert_latest(spark.read.parquet(current_path), updates, keys, order)
    else:
        merged = latest_per_key(updates, keys, [order])
    merged.write.mode("errorifexists").parquet(target)
    return target


def write_current_samples(spark: SparkSession, current_path: str | None, updates: DataFrame,
                          target: str) -> str:
    """Upsert hourly samples into the current-samples table (natural key)."""
    return merge_into_table(spark, current_path, updates, SAMPLE_KEY, "landed_at", target)


def write_current_fires(spark: SparkSession, current_path: str | None, updates: DataFrame,
                        target: str) -> str:
    """Upsert fire reports into the fires table keyed by fod_id."""
    return merge_into_table(spark, current_path, updates, ["fod_id"], "reported_at", target)


def sample_reasons(samples: DataFrame) -> DataFrame:
    """Samples with ``reason``: the first failed check, NULL when clean."""
    def digits(c: str, n: int) -> F.Column:
        return F.coalesce(F.col(c).rlike(f"^[0-9]{{{n}}}\\z"), F.lit(False))
    reason = (F.when(~digits("county_code", 3), "county_code")
              .when(~digits("state_code", 2), "state_code")
              .when(to_float("sample_measurement").isNull(), "value")
              .when(to_float("latitude").isNull() | to_float("longitude").isNull(), "coordinates")
              .when(iso_date("date_local").isNull(), "date"))
    return samples.withColumn("reason", reason)


def hourly_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every hourly sample with the first check it fails, NULL when clean."""
    checked = sample_reasons(read_table(spark, root, "hourly_samples"))
    return checked.select(*SAMPLE_KEY, "landed_at", "reason")


_NUM = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'"

HOURLY_VALIDATION_SQL = f"""
SELECT {', '.join(SAMPLE_KEY)}, landed_at, CASE
  WHEN county_code IS NULL OR NOT regexp_full_match(county_code, '[0-9]{{3}}') THEN 'county_code'
  WHEN state_code IS NULL OR NOT regexp_full_match(state_code, '[0-9]{{2}}') THEN 'state_code'
  WHEN sample_measurement IS NULL OR NOT regexp_full_match(trim(sample_measurement), {_NUM})
    OR TRY_CAST(trim(sample_measurement) AS FLOAT) IS NULL THEN 'value'
  WHEN latitude IS NULL OR longitude IS NULL
    OR NOT regexp_full_match(trim(latitude), {_NUM})
    OR NOT regexp_full_match(trim(longitude), {_NUM}) THEN 'coordinates'
  WHEN NOT regexp_full_match(date_local, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    OR TRY_CAST(date_local AS DATE) IS NULL THEN 'date'
  END AS reason
FROM hourly_samples
"""


def run_hourly_validation(spark: SparkSession, root: str, clean_target: str,
                          quarantine_target: str, mode: str = "errorifexists") -> DataFrame:
    """Write clean samples and whole failing samples (with reason) to two
    tables; return rows per reason (NULL = clean)."""
    checked = sample_reasons(read_table(spark, root, "hourly_samples"))
    return write_checked(checked, clean_target, quarantine_target, mode)
