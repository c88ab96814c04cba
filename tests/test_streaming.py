import datetime as dt

from pyspark.sql import functions as F

from quotehouse.operators import cleaning, ingest, loading
from quotehouse.sources.warehouse import Warehouse
from quotehouse.streaming import ingest as stream


def _split_landings(spark, sf001, folder, parts):
    """Write the landing table as ``parts`` files in landed order, as a landing zone would fill."""
    df = spark.read.parquet(f"{sf001}/price_payloads.parquet")
    rows = df.orderBy("landed_at", "landing_id").collect()
    step = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * step:(i + 1) * step]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def test_acceptance_counts_survive_restart(spark, sf001, workdir):
    src = f"{workdir}/landing"
    _split_landings(spark, sf001, src, 4)
    out, ckpt = f"{workdir}/counts", f"{workdir}/ckpt"
    files = [f"{src}/part-{i:03d}" for i in range(4)]
    live = f"{workdir}/live"
    import shutil

    # Two files land, the stream runs and stops; two more land and it resumes from the checkpoint.
    for f in files[:2]:
        shutil.copytree(f, f"{live}/{f.split('/')[-1]}")
    stream.start_acceptance_counts(stream.landing_stream(spark, f"{live}/*", 1), out, ckpt).awaitTermination()
    for f in files[2:]:
        shutil.copytree(f, f"{live}/{f.split('/')[-1]}")
    stream.start_acceptance_counts(stream.landing_stream(spark, f"{live}/*", 1), out, ckpt).awaitTermination()
    got = {r.snapshot_date: (r.received, r.accepted, r.rejected) for r in stream.acceptance_counts(spark, out).collect()}

    landings = spark.read.parquet(f"{sf001}/price_payloads.parquet")
    firsts = stream.first_landings(landings)
    classified = ingest.classify_payloads(firsts)
    want = {
        r.snapshot_date: (r.received, r.accepted, r.received - r.accepted)
        for r in classified.groupBy("snapshot_date").agg(
            F.count(F.lit(1)).alias("received"), F.count_if("accepted").alias("accepted")
        ).collect()
    }
    assert got == want


def test_fact_stream_equals_batch(spark, sf001, workdir):
    src = f"{workdir}/landing"
    _split_landings(spark, sf001, src, 3)
    facts = spark.read.parquet(f"{sf001}/price_facts.parquet")
    companies = spark.read.parquet(f"{sf001}/company_dim.parquet")
    wh = Warehouse(spark, f"{workdir}/wh", base_facts=facts, base_companies=companies)
    q = stream.start_fact_ingestion(stream.landing_stream(spark, f"{src}/*", 1), wh, f"{workdir}/ckpt")
    q.awaitTermination()
    got = {(r.date_id, r.company_id): (r.close_price, r.volume) for r in wh.appended_facts().collect()}

    # The same rows from one batch pass: first landings, earliest landed bar, new keys only.
    landings = spark.read.parquet(f"{sf001}/price_payloads.parquet")
    firsts = stream.first_landings(landings).withColumn("symbol", F.replace(F.substring_index("object_key", "/", -1), F.lit(".json"), F.lit("")))
    parsed = ingest.parse_price_bars(firsts)
    bars = cleaning.with_measures(cleaning.valid_bars(parsed)).join(firsts.select("object_key", "landed_at", "landing_id"), "object_key")
    clean = cleaning.first_bar_per_day(bars, ("landed_at", "landing_id"))
    keyed = loading.without_stored_keys(loading.resolve_keys(clean, companies), facts)
    want = {(r.date_id, r.company_id): (r.close_price, r.volume) for r in loading.to_fact_rows(keyed, dt.datetime(2024, 1, 1)).collect()}
    assert got == want and len(got) > 0
    # A second start finds nothing new.
    stream.start_fact_ingestion(stream.landing_stream(spark, f"{src}/*", 1), wh, f"{workdir}/ckpt").awaitTermination()
    assert wh.appended_facts().count() == len(got)
