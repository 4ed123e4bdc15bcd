"""Command line: run the warehouse jobs.

    python -m skyledger init    --warehouse ROOT [--import-from FOLDER]
    python -m skyledger refresh --warehouse ROOT --run-date 2025-12-31 [--responses FOLDER]
    python -m skyledger build   --warehouse ROOT [--mart-to FOLDER]
    python -m skyledger seed    --warehouse ROOT --batch FOLDER
    python -m skyledger update  --warehouse ROOT --batch FOLDER --run-date 2025-12-01
    python -m skyledger merge   --warehouse ROOT
    python -m skyledger facts   --warehouse ROOT

``--responses`` replays stored responses (``weather_response.parquet`` and
``aq_response.parquet`` in FOLDER) instead of calling the services.
``--mart-to`` also writes the daily mart, as Parquet, to ``daily_mart`` in a folder, in
place of an earlier export; ``refresh`` takes it too. Views end with the command, the folder stays.

``seed`` adds the new cities of a batch and ``update`` takes over changed details of known ones from the
run date on. ``merge`` joins cities stored twice. ``facts`` brings the stored daily facts up to date.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import functions as F


def _transports(spark, args, run_date):
    from skyledger.sources.fetch import HttpTransport, ResponseTableTransport
    from skyledger.sources.tables import read_table

    if not args.responses:
        return HttpTransport(args.fetch_partitions), HttpTransport(args.fetch_partitions)
    weather = read_table(spark, args.responses, "weather_response").filter(F.col("run_date") == F.lit(run_date))
    aq = read_table(spark, args.responses, "aq_response")
    return (ResponseTableTransport(weather, {"city_id": "city_id"}),
            ResponseTableTransport(aq, {"city_id": "city_id", "date": "day"}))


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="skyledger")
    parser.add_argument("command", choices=["init", "refresh", "build", "seed", "update", "merge", "facts"])
    parser.add_argument("--warehouse", required=True)
    parser.add_argument("--import-from")
    parser.add_argument("--run-date", type=dt.date.fromisoformat)
    parser.add_argument("--responses")
    parser.add_argument("--batch")
    parser.add_argument("--mart-to")
    parser.add_argument("--fetch-partitions", type=int, default=16)
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    from skyledger.plans import models, refresh
    from skyledger.session import build_session
    from skyledger.sources.warehouse import Warehouse

    spark = build_session(args.master)
    wh = Warehouse(spark, args.warehouse)
    if args.command == "init":
        if args.import_from:
            wh.import_tables(args.import_from)
        wh.init_tables()
    elif args.command == "refresh":
        run_date = args.run_date or dt.date.today()
        clock = dt.datetime.now(dt.timezone.utc)
        weather_t, aq_t = _transports(spark, args, run_date)
        result = refresh.daily_refresh(wh, weather_t, aq_t, run_date, clock)
        for step, outcome in result.outcomes.items():
            print(f"{step}: {outcome}")
        if args.mart_to:
            models.export_daily_mart(result.mart, args.mart_to)
        return 0 if all(o.startswith("ok") for o in result.outcomes.values()) else 1
    elif args.command == "build":
        build = models.build_models(wh)
        build.summary.show(truncate=False)
        passed = True
        try:
            models.run_model_tests(build.models)
        except models.AssertionsFailed as err:  # the models are published all the same
            print(err, file=sys.stderr)
            passed = False
        try:
            if args.mart_to:
                models.export_daily_mart(build.models["mart_city_daily_stats"], args.mart_to)
        finally:
            wh.drop_staged()
        return 0 if passed else 1
    elif args.command == "seed":
        from skyledger.plans.cities import load_cities
        from skyledger.sources.tables import read_table

        added = load_cities(wh, read_table(spark, args.batch, "city_batch"))
        print(f"added {added.count()} cities")
    elif args.command == "update":
        from skyledger.plans.update_cities import update_cities
        from skyledger.sources.tables import read_table

        batch = read_table(spark, args.batch, "city_batch")
        history = update_cities(wh, batch, args.run_date or dt.date.today())
        print(f"{history.count()} versions of cities")
        wh.drop_staged()
    elif args.command == "merge":
        from skyledger.plans.merge_cities import merge_duplicate_cities

        print(f"merged {merge_duplicate_cities(wh).where('n_cities > 1').count()} groups of cities")
        wh.drop_staged()
    elif args.command == "facts":
        from skyledger.plans import city_days

        print(f"{city_days.refresh(wh, city_days.FACTS).count()} daily facts")
    return 0


if __name__ == "__main__":
    sys.exit(main())
