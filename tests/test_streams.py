import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from wattwise.plans import streams as SS
from wattwise.plans import zones as Z
from wattwise.streaming import readings as ST
from tests.compare import assert_same, duck


def _staged_source(spark, root, parts=4):
    """Write the readings as several files in arrival order, so a stream sees
    them over several micro-batches."""
    src = tempfile.mkdtemp(prefix="stream-src-")
    raw = spark.read.parquet(f"{root}/meter_readings.parquet")
    ranked = raw.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at", "reading_id")))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{src}/part{p}")
    return src


def test_zone_stream_with_restart_equals_batch_totals(spark, odd_root):
    src = _staged_source(spark, odd_root)
    out = tempfile.mkdtemp(prefix="stream-out-")
    pattern = f"{src}/part*/*.parquet"
    # first run sees only two files, then stops; the second run resumes from the checkpoint
    ST.zone_load_stream(spark, f"{src}/part[12]/*.parquet", out, files_per_trigger=1)
    ST.zone_load_stream(spark, pattern, out, files_per_trigger=1)
    assert_same(ST.read_zone_load(spark, out), odd_root, Z.ZONE_HOURLY_TOTALS_SQL)


def test_ingest_stream_drops_redeliveries_across_batches(spark, odd_root):
    src = _staged_source(spark, odd_root)
    out = tempfile.mkdtemp(prefix="stream-out-")
    paths = ST.ingest_stream(spark, f"{src}/part*/*.parquet", out, files_per_trigger=1)
    assert_same(spark.read.parquet(paths["clean"]).select(*ST.CLEAN_COLUMNS), odd_root, SS.STREAM_METER_READINGS_SQL)
    bad = spark.read.parquet(paths["quarantine"])
    n_bad = duck(odd_root, """
        SELECT count(DISTINCT reading_id) AS n FROM meter_readings""")["n"][0]
    assert bad.select("reading_id").distinct().count() == bad.count() <= n_bad


def test_merge_is_batch_order_free(spark, odd_root):
    raw = spark.read.parquet(f"{odd_root}/meter_readings.parquet")
    a = SS.merge_batches(spark, raw, tempfile.mkdtemp(prefix="merge-a-"), "month").read()
    b_dir = tempfile.mkdtemp(prefix="merge-b-")
    cur = ST.current_table(spark, b_dir)
    from wattwise.operators import readings as R
    valid = R.valid_readings(raw).select(*ST.CURRENT_COLUMNS)
    # reversed halves, with one batch applied twice
    cur.merge(valid.where(F.col("received_at") >= "2025-01-01"), "late")
    cur.merge(valid.where(F.col("received_at") < "2025-01-01"), "early")
    cur.merge(valid.where(F.col("received_at") < "2025-01-01"), "early")
    b = cur.read()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
