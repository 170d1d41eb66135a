"""Model and file jobs over a data folder. Each takes ``(spark, folder)`` and returns a DataFrame.

Jobs that write (models, exports, quarantines, landed tables) write under a
fresh folder below ``spark.checkpoint.dir`` and return what they wrote, read
back through Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import schemas
from zonecast.functions.messages import to_messages
from zonecast.operators import model as M
from zonecast.operators import quality, reports, zones
from zonecast.session import pin_utc, workspace
from zonecast.sources import lines as line_io
from zonecast.sources import pickup_files
from zonecast.sources.tables import CENTRES, ENRICHED, LINES, MESSAGES, PICKUPS, read_centres, read_table
from zonecast.streaming.sinks import publish_to_folder

# The zone model of the batch job: 20 zones, 5 Lloyd iterations, seed 1.
JOB_K, JOB_ITER, SEED = 20, 5, 1
# The interactive study: 10 zones, 10 iterations.
STUDY_K, STUDY_ITER = 10, 10
SPLIT = (0.7, 0.3)
SPLIT_SEED = 5043
PICKUP_COLUMNS = ["dt", "lat", "lon", "base"]


def _pickups(spark: SparkSession, folder: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, folder, PICKUPS).select(*PICKUP_COLUMNS)


def _centre_frame(spark: SparkSession, centres: zones.Centres) -> DataFrame:
    return centres.to_frame(spark)


def fit_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Fit 20 zones by k-means on the valid pickup coordinates; returns the centre table."""
    model = M.fit_zones(_pickups(spark, folder), k=JOB_K, max_iter=JOB_ITER, seed=SEED)
    return _centre_frame(spark, M.centres_of(model))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every pickup labelled ``train`` (70%) or ``test`` (30%) at random, seed 5043."""
    return M.train_test_split(_pickups(spark, folder), SPLIT, SPLIT_SEED)


def keyed_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every pickup labelled ``train`` (70%) or ``test`` (30%), all copies of a record alike, seed 5043."""
    return M.keyed_split(_pickups(spark, folder), SPLIT, SPLIT_SEED)


def fit_and_evaluate_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Fit 20 zones on the 70% training part, save them as the zone model, and measure both parts.

    Returns each centre with the training and test rows nearest to it and their squared
    distances. Similar costs per row in both parts show that the zones fit unseen pickups.
    """
    root = workspace(spark, "fit_and_evaluate_zones")
    split = M.train_test_split(_pickups(spark, folder), SPLIT, SPLIT_SEED)
    centres = M.fit_centres(split.where("part = 'train'"), JOB_K, JOB_ITER, SEED)
    M.save_centres(centres.to_frame(spark), f"{root}/model")
    zones.evaluate(split, M.load_centres(spark, f"{root}/model")).write.parquet(f"{root}/centres")
    return spark.read.parquet(f"{root}/centres")


def _fit_on_train(pickups: DataFrame, k: int, max_iter: int):
    split = M.train_test_split(pickups, SPLIT, SPLIT_SEED)
    train = split.where(F.col("part") == "train").drop("part")
    test = split.where(F.col("part") == "test").drop("part")
    model = M.fit_zones(train, k=k, max_iter=max_iter, seed=SEED)
    return model, train, test


def training_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """The training part of a 20-zone fit, each row with the zone it was given."""
    model, train, _ = _fit_on_train(_pickups(spark, folder), JOB_K, JOB_ITER)
    return zones.assign_zones(train, M.centres_of(model))


def notebook_zone_study(spark: SparkSession, folder: str) -> DataFrame:
    """The interactive study: 10 zones fitted on the 70% part; training rows with zone and centre."""
    model, train, _ = _fit_on_train(_pickups(spark, folder), STUDY_K, STUDY_ITER)
    return zones.with_centres(train, M.centres_of(model))


def train_and_report(spark: SparkSession, folder: str) -> DataFrame:
    """The batch job: scan the export files with the fixed schema, split 70/30, fit 20 zones,
    report demand on the test part, save the model and export the test assignments.

    The labelled split and the scored test part are each written once as tables
    in the job folder; the fit, the five reports and the export read those
    tables, so no step re-parses the input and a lost executor recomputes from
    a short lineage. Returns the busiest (hour, zone) report.
    """
    pin_utc(spark)
    root = workspace(spark, "train_and_report")
    pickups = line_io.csv_scan(read_table(spark, folder, LINES))
    M.train_test_split(pickups, SPLIT, SPLIT_SEED).write.partitionBy("part").parquet(f"{root}/split")
    split = spark.read.parquet(f"{root}/split")
    train = split.where(F.col("part") == "train").drop("part")
    test = split.where(F.col("part") == "test").drop("part")
    model = M.fit_zones(train, k=JOB_K, max_iter=JOB_ITER, seed=SEED)
    M.save_model(model, f"{root}/model")
    zones.assign_zones(test, M.centres_of(model)).write.parquet(f"{root}/test_assignments")
    assigned = spark.read.parquet(f"{root}/test_assignments")
    for name, report in {
        "calendar_counts": reports.calendar_counts(assigned),
        "busiest_hours": reports.busiest_hours(assigned),
        "zone_counts": reports.zone_counts(assigned),
        "zone_counts_sql": reports.zone_counts_sql(assigned, "test_assignments"),
        "hourly_totals": reports.hourly_totals(assigned, view="test_assignments"),
    }.items():
        report.write.parquet(f"{root}/reports/{name}")
    export_assignments_to(assigned, f"{root}/assignments")
    return spark.read.parquet(f"{root}/reports/busiest_hours")


def export_assignments_to(assigned: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``dt, lat, lon, base, cid`` as JSON lines in pickup-time order (null times first).

    Nulls are omitted and timestamps written in UTC. The default mode fails when
    ``path`` exists; pass ``mode="overwrite"`` to replace it.
    """
    ordered_by_time(zones.assignments(assigned)).write.mode(mode).option("timeZone", "UTC").json(path)


def ordered_by_time(df: DataFrame) -> DataFrame:
    """Sort by ``dt`` (nulls first); position, base and a per-row sequence break ties.

    The tie-breakers let the range partitioning behind the sort split rows that
    share a time, or are exact repeats, across tasks instead of one.
    """
    keys = [F.asc_nulls_first(c) for c in ("dt", "lat", "lon", "base")]
    return df.withColumn("_seq", F.monotonically_increasing_id()).orderBy(*keys, "_seq").drop("_seq")


EXPORT_SCHEMA = "dt TIMESTAMP, lat DOUBLE, lon DOUBLE, base STRING, cid INT"


def export_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Export every valid pickup with its zone id as JSON lines ordered by time; returns the export."""
    root = workspace(spark, "export_assignments")
    assigned = zones.assign_zones(_pickups(spark, folder), read_centres(spark, folder))
    export_assignments_to(assigned, f"{root}/assignments")
    return spark.read.schema(EXPORT_SCHEMA).option("timeZone", "UTC").json(f"{root}/assignments")


def save_and_load_model(spark: SparkSession, folder: str) -> DataFrame:
    """Save the zone model (the saved centres) to a folder, load it back and list its centres."""
    root = workspace(spark, "save_and_load_model")
    M.save_centres(read_table(spark, folder, CENTRES), f"{root}/model")
    return M.load_centres(spark, f"{root}/model").to_frame(spark)


def lloyd_refine(spark: SparkSession, folder: str) -> DataFrame:
    """Refine the saved centres by up to 5 Lloyd steps, stopping once no centre moves 1e-4 degrees."""
    final, counts, steps = M.lloyd_refine(_pickups(spark, folder), read_centres(spark, folder), 5, 1e-4)
    rows = [(c, a, b, counts.get(c, 0), steps) for c, a, b in zip(final.cids, final.lats, final.lons)]
    return spark.createDataFrame(rows, "cid INT, clat DOUBLE, clon DOUBLE, n BIGINT, steps INT")


def zone_refit_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Whether refitting pays off: the latest month's within-zone cost under the saved centres
    and under centres refined on that month (up to 5 Lloyd steps from the saved ones).

    One row: year, month, n (valid pickups of the month), cost_saved, cost_refit,
    gain (share of cost removed by the refit) and steps.
    """
    pickups = _pickups(spark, folder)
    start = F.date_trunc("month", F.max("dt"))
    latest = pickups.agg(F.year(start).alias("y"), F.month(start).alias("m"), start.cast("string").alias("start")).first()
    if latest.start is None:
        return spark.createDataFrame([], REFIT_SCHEMA)
    # No pickup is later than the latest month, so its start is all that the scan has to look for.
    month = pickups.where(F.col("dt") >= F.lit(latest.start).cast("timestamp"))
    saved = read_centres(spark, folder)
    refined, _, steps = M.lloyd_refine(month, saved, 5, 1e-4)
    before = zones.zone_cost(month, saved).agg(F.sum("n").alias("n"), F.sum("cost").alias("cost")).first()
    after = zones.zone_cost(month, refined).agg(F.sum("cost").alias("cost")).first()
    n, cost_saved, cost_refit = before.n or 0, before.cost or 0.0, after.cost or 0.0
    gain = 1.0 - cost_refit / cost_saved if cost_saved else 0.0
    return spark.createDataFrame([(latest.y, latest.m, n, cost_saved, cost_refit, gain, steps)], REFIT_SCHEMA)


ROLL_SCHEMA = """cid INT, clat DOUBLE, clon DOUBLE, old_clat DOUBLE, old_clon DOUBLE, moved DOUBLE, n BIGINT, kept BIGINT"""


def roll_zone_model(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the saved zone model by one fitted on the current pickups, with zone ids carried over.

    Returns each zone's new and old centre, how far it moved, its pickups and how many of
    them had the same zone id before.
    """
    path = f"{workspace(spark, 'roll_zone_model')}/model"
    M.save_centres(read_table(spark, folder, CENTRES), path)
    rolled, rows = M.roll_model(_pickups(spark, folder), M.load_centres(spark, path), JOB_ITER, SEED)
    M.save_centres(rolled.to_frame(spark), path)
    return spark.createDataFrame(rows, ROLL_SCHEMA)


REFIT_SCHEMA = "year INT, month INT, n BIGINT, cost_saved DOUBLE, cost_refit DOUBLE, gain DOUBLE, steps INT"

CHOOSE_K = (5, 10, 15, 20, 25, 30)


def choose_k(spark: SparkSession, folder: str) -> DataFrame:
    """Within-zone cost of k-means fits for a range of k, to choose the number of zones."""
    curve = M.cost_curve(_pickups(spark, folder), CHOOSE_K, max_iter=20, seed=SEED)
    return spark.createDataFrame(curve, "k INT, centres INT, cost DOUBLE")


def backfill_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched messages for archived export lines, as the stream would have published them.

    Accepted lines are written as JSON lines keyed by file and line number;
    rejected lines go to a quarantine table with their text and reason.
    """
    root = workspace(spark, "backfill_enriched")
    parsed = line_io.parse_lines(read_table(spark, folder, LINES))
    good = line_io.accepted(parsed)
    enriched = zones.with_centres(good, read_centres(spark, folder)).select(
        "file", "line_no", "cid", "dt", "lat", "lon", "base", "clat", "clon"
    )
    to_messages(enriched).write.mode("errorifexists").text(f"{root}/enriched")
    line_io.rejected(parsed).write.mode("errorifexists").parquet(f"{root}/quarantine")
    schema = "file STRING, line_no BIGINT, " + schemas.ENRICHED_DDL
    text = spark.read.text(f"{root}/enriched")
    return text.select(F.from_json("value", schema).alias("m")).select("m.*")


def publish_pickup_files(spark: SparkSession, folder: str) -> DataFrame:
    """Replay export lines into a topic folder, one unkeyed message per line, in line order."""
    root = workspace(spark, "publish_pickup_files")
    messages = line_io.line_messages(read_table(spark, folder, LINES))
    publish_to_folder(messages, f"{root}/topic", ["file", "line_no"])
    return spark.read.parquet(f"{root}/topic")


def dedupe_landed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The landed intake topic with landing repeats removed, written as a table."""
    pin_utc(spark)
    root = workspace(spark, "dedupe_landed_messages")
    quality.dedupe_messages(read_table(spark, folder, MESSAGES)).write.parquet(f"{root}/messages")
    return spark.read.parquet(f"{root}/messages")


def load_pickup_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load all export files into one clean pickup table; returns the table.

    Rejected lines are kept with their file, line number, text and reason.
    """
    pin_utc(spark)
    root = workspace(spark, "load_pickup_files")
    pickup_files.load_files(read_table(spark, folder, LINES), root)
    pickup_files.clean_pickups(spark, root).write.parquet(f"{root}/clean")
    return spark.read.parquet(f"{root}/clean")


def rescore_enriched_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the landed enriched feed to the saved centres, after the zone model has changed.

    Corrected messages are published as a topic folder under their old identity, and messages
    without usable coordinates go to a quarantine table. Returns each corrected message's
    fields, the zone it came with and whether anything changed.
    """
    pin_utc(spark)
    root = workspace(spark, "rescore_enriched_feed")
    rescore_feed(read_table(spark, folder, ENRICHED), read_centres(spark, folder), root)
    columns = [*quality.MESSAGE_ID, "cid", "dt", "lat", "lon", "base", "clat", "clon", "old_cid", "changed"]
    return spark.read.parquet(f"{root}/scored").where("changed IS NOT NULL").select(*columns)


def rescore_feed(messages: DataFrame, centres: zones.Centres, root: str) -> None:
    """Write ``scored``, ``corrected`` (messages) and ``quarantine`` below ``root``."""
    quality.rescored(messages, centres).write.parquet(f"{root}/scored")
    scored = messages.sparkSession.read.parquet(f"{root}/scored")
    value = F.to_json(F.struct(*schemas.ENRICHED.fieldNames())).alias("value")
    scored.where("changed IS NOT NULL").select(*quality.MESSAGE_ID, "timestamp", value).write.parquet(f"{root}/corrected")
    scored.where("changed IS NULL").select(*quality.MESSAGE_ID, "timestamp", "value").write.parquet(f"{root}/quarantine")
