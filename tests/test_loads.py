import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import EXAMPLE, aq_responses, aq_rows, dim, weather_responses
from skyledger.plans import entrypoints, ingest, models, refresh
from skyledger.sources.fetch import FetchError, ResponseTableTransport
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.air_quality import start_upsert_stream
from skyledger.streaming.weather import start_hourly_stream
from skyledger.operators import weather

D = Decimal
RUN = dt.date(2025, 11, 11)
DAY = dt.date(2025, 11, 10)
CLOCK = dt.datetime(2025, 11, 11, 6)
OTHER = dt.date(2025, 11, 1)
OLD_TS = dt.datetime(2025, 11, 2, 6)


def warehouse(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.append("dim_city", dim(spark))
    wh.init_tables()
    return wh


def weather_transport(spark, rows):
    return ResponseTableTransport(weather_responses(spark, rows).filter(F.col("run_date") == RUN),
                                  {"city_id": "city_id"})


def aq_transport(spark, rows):
    return ResponseTableTransport(aq_responses(spark, rows), {"city_id": "city_id", "date": "day"})


def test_weather_load_appends_whole_payloads_and_reruns_duplicate(spark, scratch):
    wh = warehouse(spark, scratch)
    t = weather_transport(spark, [(1, RUN, 200, EXAMPLE), (2, RUN, 200, {}), (3, RUN, 500, {"error": True})])
    added = ingest.ingest_weather(wh, t, RUN, CLOCK).orderBy("city_id").collect()
    assert [(r.city_id, r.date_from, r.date_to, r.ingest_ts) for r in added] == [
        (1, dt.date(2025, 11, 9), DAY, CLOCK), (2, RUN, RUN, CLOCK)]
    assert "wind_speed_10m" in added[0].payload
    ingest.ingest_weather(wh, t, RUN, CLOCK)
    assert wh.read("weather_raw").count() == 4


def test_weather_load_is_all_or_nothing(spark, scratch):
    wh = warehouse(spark, scratch)
    failing = weather_transport(spark, [(1, RUN, 200, EXAMPLE), (2, RUN, 500, {"error": True})])
    with pytest.raises(FetchError, match=r"\(2, 500\)"):
        ingest.ingest_weather(wh, failing, RUN, CLOCK)
    missing = weather_transport(spark, [(1, RUN, 200, EXAMPLE)])
    with pytest.raises(FetchError):
        ingest.ingest_weather(wh, missing, RUN, CLOCK)
    malformed = weather_transport(spark, [(1, RUN, 200, EXAMPLE), (2, RUN, 200, '{"hourly": ')])
    with pytest.raises(FetchError):
        ingest.ingest_weather(wh, malformed, RUN, CLOCK)
    assert wh.read("weather_raw").count() == 0


def stored_aq(spark):
    return aq_rows(spark, [
        (OLD_TS, 1, DAY, "pm25", D("5"), "µg/m³", "manual"),
        (OLD_TS, 1, DAY, "o3", D("6"), "µg/m³", "open-meteo"),
        (OLD_TS, 1, DAY, "PM25", D("1"), None, "manual"),
        (OLD_TS, 1, OTHER, "pm25", None, None, "manual"),
    ])


def test_upsert_keeps_source_and_leaves_other_rows(spark, scratch):
    wh = warehouse(spark, scratch)
    wh.append("air_quality", stored_aq(spark))
    batch = spark.createDataFrame([(1, DAY, "pm25", D("7"), "µg/m³"), (2, DAY, "no2", D("3"), "µg/m³")],
                                  "city_id bigint, date date, parameter string, value decimal(18,6), unit string")
    assert ingest.upsert_air_quality(wh, batch, CLOCK)
    second = batch.withColumn("value", F.when(F.col("parameter") == "pm25", F.lit(D("9"))).otherwise(F.col("value")))
    assert ingest.upsert_air_quality(wh, second, CLOCK)
    rows = {(r.city_id, r.date, r.parameter): r for r in wh.read("air_quality").collect()}
    assert len(rows) == 5
    assert (rows[(1, DAY, "pm25")].value, rows[(1, DAY, "pm25")].source, rows[(1, DAY, "pm25")].ingest_ts) == (
        D("9"), "manual", CLOCK)
    assert (rows[(2, DAY, "no2")].source, rows[(2, DAY, "no2")].ingest_ts) == ("open-meteo", CLOCK)
    assert rows[(1, DAY, "o3")].ingest_ts == OLD_TS and rows[(1, DAY, "PM25")].value == D("1")
    assert rows[(1, OTHER, "pm25")].value is None and rows[(1, OTHER, "pm25")].ingest_ts == OLD_TS


def test_empty_batch_writes_nothing(spark, scratch):
    wh = warehouse(spark, scratch)
    wh.append("air_quality", stored_aq(spark))
    empty = spark.createDataFrame([], "city_id bigint, date date, parameter string, value decimal(18,6), unit string")
    assert not ingest.upsert_air_quality(wh, empty, CLOCK)
    assert ingest.load_summary(empty, DAY).collect()[0].n_rows == 0
    assert wh.read("air_quality").count() == 4


def test_upsert_rejects_repeated_keys_and_on_request_unknown_cities(spark, scratch):
    wh = warehouse(spark, scratch)
    schema = "city_id bigint, date date, parameter string, value decimal(18,6), unit string"
    repeated = spark.createDataFrame([(1, DAY, "pm25", D(1), "u"), (1, DAY, "pm25", D(2), "u")], schema)
    with pytest.raises(ingest.LoadRejected):
        ingest.upsert_air_quality(wh, repeated, CLOCK)
    orphan = spark.createDataFrame([(99, DAY, "pm25", D(1), "u")], schema)
    with pytest.raises(ingest.LoadRejected):
        ingest.upsert_air_quality(wh, orphan, CLOCK, wh.read("dim_city"))
    assert wh.read("air_quality").count() == 0
    assert ingest.upsert_air_quality(wh, orphan, CLOCK) == 1
    assert [r.city_id for r in wh.read("air_quality").collect()] == [99]


def test_aq_load_skips_http_errors_and_fails_on_timeouts(spark, scratch):
    wh = warehouse(spark, scratch)
    body = {"hourly": {"pm2_5": [10.0, None, 11.0, 11.0], "pm10": [0.0, 0.0], "ozone": [None, None]}}
    t = aq_transport(spark, [(1, DAY, 200, body), (2, DAY, 500, {"error": True}), (3, DAY, 200, body)])
    result = ingest.ingest_air_quality(wh, t, RUN, CLOCK)
    assert (result.n_rows, result.skipped.collect()) == (2, [(2, 500)])
    assert sorted((r.city_id, r.parameter, r.value) for r in wh.read("air_quality").collect()) == [
        (1, "pm10", D("0")), (1, "pm25", D("10.667"))]
    again = ingest.ingest_air_quality(wh, t, RUN, CLOCK)
    assert again.n_rows == 2 and wh.read("air_quality").count() == 2
    timeout = aq_transport(spark, [(1, DAY, 200, body)])
    with pytest.raises(FetchError):
        ingest.ingest_air_quality(warehouse(spark, scratch + "/b"), timeout, RUN, CLOCK)


def test_aq_fetch_accepts_nan_but_not_malformed_json(spark, scratch):
    wh = warehouse(spark, scratch)
    nan = '{"hourly": {"pm2_5": [NaN, 2.0, NaN]}}'
    t = aq_transport(spark, [(1, DAY, 200, nan), (2, DAY, 200, {"hourly": {}})])
    assert ingest.ingest_air_quality(wh, t, RUN, CLOCK).n_rows == 1
    bad = aq_transport(spark, [(1, DAY, 200, '{"hourly": [1,'), (2, DAY, 200, {})])
    with pytest.raises(FetchError):
        ingest.ingest_air_quality(wh, bad, RUN, CLOCK)


def test_views_follow_loads_and_the_table_waits_for_a_rebuild(spark, scratch):
    wh = warehouse(spark, scratch)
    build = models.build_models(wh)
    assert {r.model: r.n_rows for r in build.summary.collect()}["fct_weather_daily"] == 0
    t = weather_transport(spark, [(1, RUN, 200, EXAMPLE), (2, RUN, 200, EXAMPLE)])
    drift = refresh.fct_snapshot_drift(wh, t, RUN, CLOCK)
    assert drift.count() == 4 and drift.filter("in_table").count() == 0
    assert spark.table(build.views["stg_weather_observations"]).count() == 4
    build = models.build_models(wh)
    assert spark.table(build.views["stg_weather_observations"]).count() == 4
    assert wh.read_table("marts", "fct_weather_daily", build.models["fct_weather_daily"].schema).count() == 4


def test_model_tests_fail_on_all_null_precipitation(spark, scratch):
    wh = warehouse(spark, scratch)
    no_rain = {"hourly": {"time": ["2025-11-10T00:00"], "temperature_2m": [1]}}
    ingest.ingest_weather(wh, weather_transport(spark, [(1, RUN, 200, no_rain), (2, RUN, 200, EXAMPLE)]), RUN, CLOCK)
    build = models.build_models(wh)
    report = {(r.model, r.column_name): r.failures for r in models.model_not_null_report(build.models).collect()}
    assert len(report) == 14 and report[("fct_weather_daily", "total_precip_mm")] == 1
    with pytest.raises(models.AssertionsFailed):
        models.run_model_tests(build.models)
    assert spark.table(build.views["mart_city_daily_stats"]).count() == 3


def test_daily_refresh_isolates_a_failed_load(spark, scratch):
    wh = warehouse(spark, scratch)
    weather_t = weather_transport(spark, [(1, RUN, 200, EXAMPLE)])  # city 2 missing: the weather load fails
    aq_t = aq_transport(spark, [(1, DAY, 200, {"hourly": {"pm10": [4]}}), (2, DAY, 200, {})])
    result = refresh.daily_refresh(wh, weather_t, aq_t, RUN, CLOCK)
    assert result.outcomes["ingest_weather"].startswith("failed")
    assert result.outcomes["ingest_air_quality"].startswith("ok")
    assert [(r.city_id, r.date, r.pm10) for r in result.mart.collect()] == [(1, DAY, D("4"))]


def test_hourly_stream_survives_restart_and_any_batch_split(spark, scratch):
    src, sink, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    from builders import raw
    payloads = [EXAMPLE, {"hourly": {"time": ["2025-01-01T00:00"], "temperature_2m": [1]}}, {}]
    for i, p in enumerate(payloads):
        raw(spark, [p], city_id=i + 1).coalesce(1).write.mode("append").parquet(src)
    start_hourly_stream(spark, src, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    late = {"hourly": {"time": ["2024-06-01T00:00"], "temperature_2m": [9]}}
    raw(spark, [late], city_id=2).coalesce(1).write.mode("append").parquet(src)
    start_hourly_stream(spark, src, sink, ckpt).awaitTermination()
    start_hourly_stream(spark, src, sink, ckpt).awaitTermination()
    streamed = sorted(map(tuple, spark.read.parquet(sink).collect()))
    expected = sorted(map(tuple, weather.stg_weather_hourly(spark.read.parquet(src)).collect()))
    assert streamed == expected and len(streamed) == 5


def test_upsert_stream_matches_one_batch_and_restarts(spark, scratch):
    wh = warehouse(spark, scratch)
    wh.append("air_quality", stored_aq(spark))
    src = f"{scratch}/responses"
    days = [(1, DAY, 200, {"hourly": {"pm25": [1], "pm2_5": [1.0, 2.0]}}),
            (2, dt.date(2025, 11, 11), 200, {"hourly": {"ozone": [3.0]}}),
            (1, OTHER, 200, {"hourly": {"pm2_5": [0.5]}})]
    for row in days[:2]:
        aq_responses(spark, [row]).coalesce(1).write.mode("append").parquet(src)
    start_upsert_stream(spark, wh, src, f"{scratch}/ckpt", max_files_per_trigger=1).awaitTermination()
    aq_responses(spark, [days[2]]).coalesce(1).write.mode("append").parquet(src)
    start_upsert_stream(spark, wh, src, f"{scratch}/ckpt").awaitTermination()
    rows = {(r.city_id, r.date, r.parameter): r for r in wh.read("air_quality").collect()}
    assert rows[(1, DAY, "pm25")].value == D("1.5") and rows[(1, DAY, "pm25")].source == "manual"
    assert rows[(1, DAY, "pm25")].ingest_ts == CLOCK
    assert rows[(2, dt.date(2025, 11, 11), "o3")].ingest_ts == dt.datetime(2025, 11, 12, 6)
    assert rows[(1, OTHER, "pm25")].value == D("0.5") and rows[(1, OTHER, "pm25")].source == "manual"
    assert len(rows) == 5


class CountingTransport:
    """Serves stored responses and counts, with an accumulator, every request it answers."""

    def __init__(self, spark, inner):
        self.inner = inner
        self.calls = spark.sparkContext.accumulator(0)

    def fetch(self, requests):
        answered = self.inner.fetch(requests)
        calls = self.calls

        def count(batches):
            for pdf in batches:
                calls.add(len(pdf))
                yield pdf

        return answered.mapInPandas(count, answered.schema)


def test_each_request_is_made_once(spark, scratch):
    wh = warehouse(spark, scratch)
    weather_t = CountingTransport(spark, weather_transport(spark, [(1, RUN, 200, EXAMPLE), (2, RUN, 200, EXAMPLE)]))
    ingest.ingest_weather(wh, weather_t, RUN, CLOCK)
    assert weather_t.calls.value == 2
    body = {"hourly": {"pm10": [4]}}
    aq_t = CountingTransport(spark, aq_transport(spark, [(1, DAY, 200, body), (2, DAY, 429, {"error": True})]))
    result = ingest.ingest_air_quality(wh, aq_t, RUN, CLOCK)
    assert (result.n_rows, result.skipped.collect(), aq_t.calls.value) == (1, [(2, 429)], 2)


def test_http_transport_fetches_from_the_executors(spark, scratch):
    import json as _json
    import os

    from skyledger.sources.fetch import HttpTransport

    # Response files made up for the test, served through file:// URLs (no network, no server).
    folder = os.path.join(scratch, "responses")
    os.makedirs(folder)
    for city in (1, 2):
        with open(os.path.join(folder, f"{city}.json"), "w") as f:
            _json.dump(EXAMPLE, f)
    wh = warehouse(spark, f"{scratch}/wh")
    transport = HttpTransport(partitions=2, url_of=lambda r: F.concat(F.lit(f"file://{folder}/"),
                                                                       r.city_id.cast("string"), F.lit(".json")))
    added = ingest.ingest_weather(wh, transport, RUN, CLOCK)
    assert sorted(r.city_id for r in added.collect()) == [1, 2]
    os.remove(os.path.join(folder, "2.json"))
    with pytest.raises(FetchError, match=r"\(2, None\)"):
        ingest.ingest_weather(wh, transport, RUN, CLOCK)
    assert wh.read("weather_raw").count() == 2


def test_a_measure_that_is_no_number_still_lands(spark, scratch):
    wh = warehouse(spark, scratch)
    odd = {"hourly": {"time": ["2025-11-10T00:00"], "temperature_2m": ["n/a"]}}
    t = weather_transport(spark, [(1, RUN, 200, odd), (2, RUN, 200, EXAMPLE)])
    assert ingest.ingest_weather(wh, t, RUN, CLOCK).filter("date_from = '2025-11-10'").count() >= 1


def test_streams_read_a_table_of_several_files(spark, data_dir, scratch):
    for name in ("weather_raw", "aq_response", "air_quality", "dim_city"):
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        table.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for stream in (entrypoints.stream_weather_hourly, entrypoints.stream_air_quality_upserts):
        assert stream(spark, scratch).count() == stream(spark, f"{data_dir}/sf0.001").count() > 0


def test_a_stored_row_of_an_unknown_city_does_not_block_loads(spark, scratch):
    wh = warehouse(spark, scratch)
    wh.append("air_quality", aq_rows(spark, [(OLD_TS, 99, DAY, "pm10", D("7"), "µg/m³", "import")]))
    batch = spark.createDataFrame([(1, DAY, "pm10", D("5"), "µg/m³")],
                                  "city_id bigint, date date, parameter string, value decimal(18,6), unit string")
    assert ingest.upsert_air_quality(wh, batch, CLOCK)
    assert sorted(r.city_id for r in wh.read("air_quality").collect()) == [1, 99]


def test_a_weather_load_stores_only_its_batch(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    given = spark.read.parquet(f"{folder}/weather_raw.parquet").count()
    loaded = entrypoints.append_raw_weather(spark, folder)
    own = [path for path in loaded.inputFiles() if "append-weather" in path]
    assert 0 < spark.read.parquet(*own).count() == loaded.count() - given


def parquet_rows(spark, folder, layer):
    """Rows stored in the folders of a layer, whatever their tables."""
    import glob

    return sum(spark.read.parquet(path).count() for path in glob.glob(f"{folder}/{layer}/*"))


def test_jobs_leave_no_staged_copies(spark, data_dir):
    checkpoints = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    import glob

    before = set(glob.glob(f"{checkpoints}/skyledger-runs/*"))
    assert entrypoints.build_models(spark, f"{data_dir}/sf0.001").count() == 6
    assert entrypoints.daily_refresh(spark, f"{data_dir}/sf0.001").count() > 0
    for run in set(glob.glob(f"{checkpoints}/skyledger-runs/*")) - before:
        assert parquet_rows(spark, run, "_staging") == 0


def test_an_upsert_stores_only_the_dates_it_touches(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    wh = Warehouse(spark, scratch)
    wh.import_tables(folder, ("dim_city",))
    wh.attach_tables(folder, ("air_quality",))
    wh.init_tables()
    given = spark.read.parquet(f"{folder}/air_quality.parquet")
    day = given.agg(F.max("date")).first()[0]
    new = spark.createDataFrame([(1, day, "made-up", D(5), "µg/m³")],
                                "city_id bigint, date date, parameter string, value decimal(18,6), unit string")
    for _ in range(2):
        assert ingest.upsert_air_quality(wh, new, CLOCK) == 1
        assert wh.read("air_quality").count() == given.count() + 1
    assert parquet_rows(spark, scratch, "raw") == given.filter(F.col("date") == day).count() + 1


def test_views_follow_an_upsert_without_a_rebuild(spark, scratch):
    wh = warehouse(spark, scratch)
    wh.append("air_quality", stored_aq(spark))
    views = models.build_models(wh).views
    batch = spark.createDataFrame([(2, DAY, "no2", D("3"), "µg/m³")],
                                  "city_id bigint, date date, parameter string, value decimal(18,6), unit string")
    ingest.upsert_air_quality(wh, batch, CLOCK)
    assert spark.table(views["stg_aq_measurements"]).count() == 5
    assert spark.table(views["mart_city_daily_stats"]).filter("no2 = 3").count() == 1


def test_the_fact_table_is_stored(spark, data_dir):
    fact = entrypoints.fct_weather_daily(spark, f"{data_dir}/sf0.001")
    assert all("/marts/fct_weather_daily/" in path for path in fact.inputFiles())
