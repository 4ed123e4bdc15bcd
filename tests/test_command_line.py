"""The commands, run in the test session on stored responses."""

from skyledger.__main__ import main


def test_commands_work_and_can_be_repeated(spark, data_dir, scratch):
    given = f"{data_dir}/sf0.001"
    warehouse, mart = f"{scratch}/warehouse", f"{scratch}/marts"
    assert main(["init", "--warehouse", warehouse, "--import-from", given]) == 0
    for _ in range(2):
        main(["refresh", "--warehouse", warehouse, "--run-date", "2025-12-31", "--responses", given, "--mart-to", mart])
    exported = spark.read.parquet(f"{mart}/daily_mart")
    assert exported.count() == exported.select("city_id", "date").distinct().count() > 0

    cities = spark.read.parquet(f"{given}/city_batch.parquet").where("lat is not null and lon is not null")
    cities.write.parquet(f"{scratch}/batch/city_batch.parquet")
    sizes = []
    for _ in range(2):
        assert main(["seed", "--warehouse", warehouse, "--batch", f"{scratch}/batch"]) == 0
        sizes.append(spark.read.parquet(f"{warehouse}/core/dim_city").count())
    for command in (["update", "--batch", f"{scratch}/batch", "--run-date", "2025-12-01"], ["merge"], ["facts"]):
        assert main([command[0], "--warehouse", warehouse, *command[1:]]) == 0
    assert sizes[0] == sizes[1] > spark.read.parquet(f"{given}/dim_city.parquet").count()
