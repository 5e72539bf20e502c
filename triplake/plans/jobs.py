"""Named jobs over a source folder of monthly ride files.

Each function takes ``(spark, source_dir)``: the folder holding ``yellow_taxi``, ``green_taxi``,
``yellow_staging``, ``green_staging``, ``fhv_trips``, ``fhvhv_trips`` and ``ingest_control``, each as
``<name>.parquet`` (a file, or a folder of monthly files). Each returns a DataFrame.

Jobs that store tables build a fresh lake under the session's shared checkpoint folder and return
what they stored. Reports run on the star derived from the source tables exactly as refine, repair
and one star load would store it; they take any ``Star``, stored or derived, so the same report runs
on a lake's tables with ``pipeline.stored_star``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import within
from ..model import FHV, FHVHV, GREEN, SAMPLE, STREET_HAIL, YELLOW, Fleet, Period
from ..operators import quality, reports, zones
from ..operators.conform import conform
from ..operators.occupancy import daily_peaks
from ..operators.outliers import approx_quartiles, outside_fences
from ..operators.star import Star, harmonise, split_star
from ..operators.star import dim_vendor as vendors
from ..session import work_dir
from ..sources.folder import SOURCE_FILE, SourceFolder
from ..sources.lake import RAW, REFINED, Lake
from ..streaming.refine_stream import start_refine_stream
from . import changes, landing, pipeline, upsert
from .concurrent import run_all

ALL_FLEETS = (YELLOW, GREEN, FHV, FHVHV)
SAMPLE_MONTHS = (2023, tuple(range(1, 7)))


# -- building blocks -----------------------------------------------------------------------------

def source(spark: SparkSession, source_dir: str) -> SourceFolder:
    return SourceFolder(spark, source_dir)


def new_lake(spark: SparkSession) -> Lake:
    """A new, empty lake in a fresh folder under the shared checkpoint folder."""
    return Lake(spark, work_dir(spark, "lake"))


def declared_raw(src: SourceFolder, fleet: Fleet) -> DataFrame:
    """All rows of a fleet's source table under its declared raw schema."""
    return src.scan_declared(fleet.source_table, fleet.raw_schema, with_source=False)


def refined_trips(src: SourceFolder, fleet: Fleet) -> DataFrame:
    """A fleet's refined rows after refine then repair: deduplicated raw plus the deduplicated,
    conformed staging file."""
    refined = pipeline.refined_rows(declared_raw(src, fleet), fleet)
    repaired = pipeline.repaired_rows(src.scan(fleet.staging_table), fleet, fleet.refined_schema)
    return refined.unionByName(repaired)


def harmonised_source(src: SourceFolder) -> DataFrame:
    return harmonise([(refined_trips(src, f), f) for f in STREET_HAIL])


def derived_star(spark: SparkSession, source_dir: str, period: Period | None = None, by_vendor: bool = False) -> Star:
    """The star one load would store after refine and repair, derived without writing.

    With a ``period`` only trips dropped off in it: the range reaches every scan, because the dropoff
    time is part of the key by which trips are deduplicated. ``by_vendor`` prepares the star for reports
    that join vendors: these are counted first, so that they are sent to the trips and no trip moves by vendor.
    """
    src = source(spark, source_dir)
    chosen = F.lit(True) if period is None else within("dropoff_datetime", period)
    star = split_star(harmonised_source(src).where(chosen))
    if by_vendor:
        # Vendors are the same before trips are deduplicated, and one column tells them.
        rows = [(declared_raw(src, f).select(*f.refined_columns).unionByName(
            conform(src.scan(f.staging_table), f.refined_schema)), f) for f in STREET_HAIL]
        star.dim_vendor = pipeline.sent_if_small(vendors(harmonise(rows).where(chosen)))
    return star


def refined_lake(spark: SparkSession, source_dir: str) -> Lake:
    """A lake whose raw street-hail tables are the source tables themselves (declared schema applied
    on read), refined and then repaired with the January staging files."""
    src = source(spark, source_dir)
    lake = new_lake(spark)
    for f in STREET_HAIL:
        lake.register_source(f, src.path(f.source_table))
    lake.register(STREET_HAIL)

    def refine_then_repair(f: Fleet) -> None:
        pipeline.refine(lake, f)
        pipeline.repair(lake, f, src.scan(f.staging_table))

    # The fleets' refined loads are independent jobs and run side by side.
    run_all([lambda f=f: refine_then_repair(f) for f in STREET_HAIL])
    return lake


def loaded_lake(spark: SparkSession, source_dir: str, fact_mode: str = "append") -> Lake:
    lake = refined_lake(spark, source_dir)
    pipeline.load_star(lake, fact_mode)
    return lake


# -- sources and landing ---------------------------------------------------------------------------

def scan_declared_fhv(spark: SparkSession, source_dir: str) -> DataFrame:
    """For-hire trip files read under the declared raw fhv schema."""
    return declared_raw(source(spark, source_dir), FHV)


def scan_declared_fhvhv(spark: SparkSession, source_dir: str) -> DataFrame:
    """High-volume for-hire trip files read under the declared raw fhvhv schema."""
    return declared_raw(source(spark, source_dir), FHVHV)


def land_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land all fleets for 2023 months 1-6 (2023-01 excluded) into a new lake; rows per period."""
    year, months = SAMPLE_MONTHS
    return landing.land_periods(source(spark, source_dir), new_lake(spark), "all", [year], list(months))


def land_from_control(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the periods the ingest control table selects; rows per landed period."""
    src = source(spark, source_dir)
    control = spark.read.parquet(src.path("ingest_control"))
    return landing.land_from_control(src, new_lake(spark), control).landed


def lake_full_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land, register, refine, repair and load the star once; row counts of every stored table."""
    src = source(spark, source_dir)
    lake = new_lake(spark)
    landing.land_available(src, lake, ALL_FLEETS)
    lake.register(ALL_FLEETS)
    run_all([lambda f=f: pipeline.refine(lake, f) for f in STREET_HAIL])
    run_all([lambda f=f: pipeline.repair(lake, f, src.scan(f.staging_table)) for f in STREET_HAIL])
    pipeline.load_star(lake)
    return lake.counts()


# -- refine and repair -------------------------------------------------------------------------------

def _refine(spark: SparkSession, source_dir: str, fleet: Fleet) -> DataFrame:
    src = source(spark, source_dir)
    lake = new_lake(spark)
    lake.register_source(fleet, src.path(fleet.source_table))
    lake.register((fleet,))
    pipeline.refine(lake, fleet)
    return lake.refined(fleet)


def refine_yellow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild refined yellow from all raw yellow rows; the stored table."""
    return _refine(spark, source_dir, YELLOW)


def refine_green(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild refined green from all raw green rows; the stored table."""
    return _refine(spark, source_dir, GREEN)


def _repair(spark: SparkSession, source_dir: str, fleet: Fleet) -> DataFrame:
    src = source(spark, source_dir)
    lake = new_lake(spark)
    lake.register((fleet,))
    return pipeline.repair(lake, fleet, src.scan(fleet.staging_table))


def repair_yellow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the drifted January yellow file into refined yellow; the appended rows."""
    return _repair(spark, source_dir, YELLOW)


def repair_green(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the drifted January green file into refined green; the appended rows."""
    return _repair(spark, source_dir, GREEN)


def conform_yellow_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """The drifted yellow staging file's refined columns cast to refined types, every row kept."""
    return conform(source(spark, source_dir).scan(YELLOW.staging_table), YELLOW.refined_schema)


def refine_yellow_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge raw yellow into refined yellow one source period at a time; the refined rows after."""
    src = source(spark, source_dir)
    lake = new_lake(spark)
    target = lake.location(REFINED, YELLOW.raw_table)
    # One monthly file per merge, in file-date order; each read touches only that file's data.
    for name in src.files(YELLOW.source_table):
        rows = src.scan_files(YELLOW.source_table, YELLOW.raw_schema, [name])
        upsert.merge_period(spark, YELLOW, rows, target, f"{lake.root}/_staging")
    lake.register_partitioned(REFINED, YELLOW.raw_table, YELLOW.refined_schema, (upsert.MONTH_PARTITION,))
    return lake.refined(YELLOW).select(*YELLOW.refined_columns)


def refine_yellow_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refine yellow as a stream over its landed monthly files; the refined rows emitted."""
    src = source(spark, source_dir)
    lake = new_lake(spark)
    landing.land_available(src, lake, (YELLOW,), exclude=())
    landed = spark.read.parquet(lake.location(RAW, YELLOW.raw_table))
    # About one source month per micro-batch, from the file listing of the landed month folders.
    files = landed.inputFiles()
    months = len({f.rsplit("/", 1)[0] for f in files}) or 1
    per_batch = max(1, -(-len(files) // months))
    sink = lake.location(REFINED, YELLOW.raw_table)
    query = start_refine_stream(spark, YELLOW, lake.location(RAW, YELLOW.raw_table), landed.schema, sink,
                                f"{lake.root}/stream/_checkpoint", max_files_per_trigger=per_batch)
    query.awaitTermination()
    lake.register_partitioned(REFINED, YELLOW.raw_table, YELLOW.refined_schema, (upsert.MONTH_PARTITION,))
    return lake.refined(YELLOW).select(*YELLOW.refined_columns)


def lake_monthly_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every delivered month of both street-hail fleets as a set of changes; the facts after the last."""
    lake = new_lake(spark)
    changes.register(lake)
    for files in changes.delivered_months(source(spark, source_dir)):
        changes.apply_month(lake, files)
    return lake.star_table("fact_trip")


def quarantine_out_of_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine raw yellow rows dated outside their file's window or ending before they start,
    refine the clean rows, and return the stored quarantine."""
    src = source(spark, source_dir)
    lake = new_lake(spark)
    lake.register((YELLOW,))
    screened = quality.screen_periods(src.scan(YELLOW.source_table), YELLOW.pickup, YELLOW.dropoff)
    lake.save(RAW, "yellow_taxi_quarantine", screened.where(F.col("reason").isNotNull()))
    pipeline.refine(lake, YELLOW, raw=screened.where(F.col("reason").isNull()))
    return lake.table(RAW, "yellow_taxi_quarantine")


# -- star -------------------------------------------------------------------------------------------

def build_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star once into an empty lake; the stored facts."""
    return loaded_lake(spark, source_dir).star_table("fact_trip")


def dim_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored vendor dimension after one load."""
    return loaded_lake(spark, source_dir).star_table("dim_vendor")


def dim_trip_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored trip-time dimension after one load."""
    return loaded_lake(spark, source_dir).star_table("dim_trip_time")


def harmonised_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refined yellow and green under common names with fleet, vendor name and calendar parts."""
    return harmonised_source(source(spark, source_dir))


def star_second_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows per fact_id after two appending loads on unchanged input."""
    lake = loaded_lake(spark, source_dir)
    pipeline.load_star(lake, "append")
    # As bytes, keys take half the space while they move.
    copies = lake.star_table("fact_trip").groupBy(F.unhex("fact_id").alias("key")).agg(F.count(F.lit(1)).alias("copies"))
    return copies.select(F.lower(F.hex("key")).alias("fact_id"), "copies")


def star_reload_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts stored after two appending loads and then one replacing load."""
    lake = loaded_lake(spark, source_dir)
    pipeline.load_star(lake, "append")
    pipeline.load_star(lake, "overwrite")
    return lake.star_table("fact_trip")


def fact_append_new_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts stored after two incremental loads that append only facts not yet stored."""
    lake = refined_lake(spark, source_dir)
    pipeline.load_star(lake, "new_only")
    pipeline.load_star(lake, "new_only")
    return lake.star_table("fact_trip")


def star_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integrity counts of a star after one load."""
    return pipeline.star_integrity(loaded_lake(spark, source_dir))


def star_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact with its vendor and trip-time attributes."""
    return reports.star_join(derived_star(spark, source_dir, by_vendor=True))


def fact_id_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-NULL fact_id values carried by two or more fact rows, with distinct five-column tuples."""
    fact = derived_star(spark, source_dir).fact.where(F.col("fact_id").isNotNull())
    per_tuple = fact.groupBy(*fact.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_tuple.groupBy("fact_id")
            .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") > 1))


# -- reports ----------------------------------------------------------------------------------------

def avg_monthly_total_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean monthly yellow revenue over January-May 2023 dropoffs, formatted."""
    return reports.avg_monthly_revenue(derived_star(spark, source_dir, SAMPLE, by_vendor=True), YELLOW.car_type, SAMPLE)


def avg_monthly_total_amount_green(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean monthly green revenue over January-May 2023 dropoffs, formatted."""
    return reports.avg_monthly_revenue(derived_star(spark, source_dir, SAMPLE, by_vendor=True), GREEN.car_type, SAMPLE)


def monthly_total_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and revenue per fleet and dropoff year and month, every date."""
    return reports.monthly_totals(derived_star(spark, source_dir, by_vendor=True))


def avg_hourly_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passengers per dropoff hour over January-May 2023, both fleets, printed, ordered by hour."""
    return reports.hourly_passenger_totals(derived_star(spark, source_dir, SAMPLE), SAMPLE)


def hourly_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and passengers per dropoff month and hour of January-May 2023."""
    return reports.hourly_passenger_figures(derived_star(spark, source_dir, SAMPLE), SAMPLE)


def may_hourly_mean_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean passengers per hour of day over the days of May 2023."""
    may = Period.months(2023, 5, 5)
    return reports.daily_hourly_mean_passengers(derived_star(spark, source_dir, may), may)


def out_of_sample_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip-time rows with a dropoff month after June in any year, oldest first."""
    return reports.out_of_sample_audit(derived_star(spark, source_dir))


def out_of_sample_complement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip-time rows whose dropoff lies outside January-May 2023, oldest first."""
    return reports.outside_period(derived_star(spark, source_dir), SAMPLE)


# -- data quality ------------------------------------------------------------------------------------

TRIP_TABLES = (
    ("yellow_taxi", YELLOW), ("green_taxi", GREEN), ("yellow_staging", YELLOW),
    ("green_staging", GREEN), ("fhv_trips", FHV), ("fhvhv_trips", FHVHV),
)
STREET_TABLES = TRIP_TABLES[:4]


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs per column for each trip table and source file."""
    src = source(spark, source_dir)
    return quality.union_all([quality.null_profile(src.scan(t), t) for t, _ in TRIP_TABLES])


def out_of_period_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each source file classed by pickup month against the file's month."""
    src = source(spark, source_dir)
    return quality.union_all([quality.out_of_period_profile(src.scan(t), t, f.pickup, f.dropoff)
                              for t, f in TRIP_TABLES])


def duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows and distinct trip keys of each street-hail table."""
    src = source(spark, source_dir)
    return quality.union_all([quality.duplicate_profile(src.scan(t), f.key, t) for t, f in STREET_TABLES])


def _fleet_rows(src: SourceFolder, fleet: Fleet) -> DataFrame:
    return src.scan(fleet.source_table).select(
        F.lit(fleet.name).alias("car_type"), SOURCE_FILE, "VendorID",
        F.col(fleet.pickup).alias("pickup_datetime"), F.col(fleet.dropoff).alias("dropoff_datetime"),
        "passenger_count", "total_amount")


def reversal_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charges and their exact reversals in raw yellow and green."""
    src = source(spark, source_dir)
    match = ["car_type", "VendorID", "pickup_datetime", "dropoff_datetime", "passenger_count"]
    return quality.union_all([quality.reversal_pairs(_fleet_rows(src, f), match) for f in STREET_HAIL])


def amount_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles and fences of total_amount per fleet and source file."""
    src = source(spark, source_dir)
    rows = quality.union_all([_fleet_rows(src, f) for f in STREET_HAIL])
    return approx_quartiles(rows, ["car_type", SOURCE_FILE], "total_amount")


def amount_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips outside exact interquartile fences of their fleet and source file."""
    src = source(spark, source_dir)
    rows = quality.union_all([_fleet_rows(src, f) for f in STREET_HAIL])
    return outside_fences(rows, ["car_type", SOURCE_FILE], "total_amount").select(
        "car_type", SOURCE_FILE, "VendorID", "pickup_datetime", "dropoff_datetime", "passenger_count",
        "total_amount", "lower_fence", "upper_fence")


def drift_cast_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome counts of casting each drifted staging column to its declared integer type."""
    src = source(spark, source_dir)
    frames = []
    for t, f in (("yellow_staging", YELLOW), ("green_staging", GREEN)):
        df = src.scan(t)
        cols = quality.floating_declared_integral(df.schema, f.raw_schema)
        frames.append(quality.cast_outcomes(df, cols, t))
    return quality.union_all(frames)


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of each trip table whose stored type differs from, or is missing in, the declared
    raw schema of its fleet."""
    src = source(spark, source_dir)
    tables = [(t, [schema for schema, _ in src.schemas(t)], f.raw_schema) for t, f in TRIP_TABLES]
    return quality.schema_drift_frame(spark, tables)


def fhv_base_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """For-hire trips per normalised dispatching base and source file, with affiliation checks."""
    trips = source(spark, source_dir).scan(FHV.source_table)
    return quality.base_activity(trips, "dispatching_base_num", "Affiliated_base_number", "SR_Flag")


def fhvhv_trip_time_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """High-volume trips per licensee and source file whose recorded trip_time differs from the
    seconds between pickup and dropoff."""
    trips = source(spark, source_dir).scan(FHVHV.source_table)
    return quality.duration_drift(trips, ["hvfhs_license_num", SOURCE_FILE], FHVHV.pickup, FHVHV.dropoff,
                                  "trip_time")


# -- zones --------------------------------------------------------------------------------------------

def pickups_by_zone_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, passengers and revenue per pickup zone and dropoff hour of January-May 2023, both fleets."""
    src = source(spark, source_dir)
    return zones.pickups_by_zone_hour([(src.scan(t), f) for t, f in STREET_TABLES], src.scan("taxi_zones"), SAMPLE)


def refined_late_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per street-hail file, those of the month before it, and those refined twice."""
    src = source(spark, source_dir)
    return quality.union_all([zones.late_rows(src.scan(f.source_table), src.scan(f.staging_table), f)
                              for f in STREET_HAIL])


def fhvhv_wait_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th percentile wait for each high-volume service, pickup zone and hour of day."""
    src = source(spark, source_dir)
    return zones.wait_times(src.scan(FHVHV.source_table), src.scan("taxi_zones"))


def zone_to_zone_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Street-hail trips between zones in January-May 2023, those the opposite way, and the median duration."""
    src = source(spark, source_dir)
    return zones.zone_flows([(src.scan(t), f) for t, f in STREET_TABLES], src.scan("taxi_zones"), SAMPLE)


def peak_trips_under_way(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most trips of each street-hail fleet under way at once on each day of January-May 2023, and when."""
    src = source(spark, source_dir)
    return daily_peaks(zones.street_trips([(src.scan(t), f) for t, f in STREET_TABLES]), SAMPLE)


def fleet_market_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fleet's share of trips per dropoff month and pickup borough of January-May 2023."""
    src = source(spark, source_dir)
    tables = [(src.scan(t), f) for t, f in TRIP_TABLES]
    return zones.market_share(tables[:4], tables[4:], src.scan("taxi_zones"), SAMPLE)


def refine_for_hire(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the refined tables of both for-hire fleets; the trips of both."""
    src, lake = source(spark, source_dir), new_lake(spark)
    run_all([lambda f=f: pipeline.refine_hired(lake, f, src.scan(f.source_table)) for f in (FHV, FHVHV)])
    return lake.table(REFINED, FHV.raw_table).unionByName(lake.table(REFINED, FHVHV.raw_table))
