from fleetlens.session import prepare_session


def test_partitioned_writes_do_not_sort_the_rows_of_a_task(spark, tmp_path):
    prepare_session(spark)
    spark.sql(f"CREATE TABLE landed_by_day (id BIGINT, day BIGINT) USING parquet PARTITIONED BY (day) LOCATION '{tmp_path}'")
    try:
        plan = spark.sql("EXPLAIN INSERT INTO landed_by_day SELECT id, id % 2 AS day FROM range(10)").first()[0]
    finally:
        spark.sql("DROP TABLE landed_by_day")
    assert "InsertIntoHadoopFsRelationCommand" in plan and "Sort" not in plan
