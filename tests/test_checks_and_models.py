"""Column checks, the check report, starter models and the model build."""

from larder.lake import Lake
from larder.operators.checks import NOT_NULL, UNIQUE, Check, check_not_null, check_unique, run_checks
from larder.operators.relational import filter_equals, filter_not_null, literal_rows, preview, union_all
from larder.plans.models import build_all_models
from larder.plans.staging import first_model, second_model
from larder.sources.tables import materialize_table


def keyed(spark):
    return spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "id bigint")


def test_unique_and_not_null(spark):
    assert [tuple(r) for r in check_unique(keyed(spark), "id").collect()] == [(1, 2)]
    assert check_not_null(keyed(spark), "id").count() == 2


def test_text_compared_exactly(spark):
    df = spark.createDataFrame([("A",), ("a ",), ("a ",), ("a",)], "k string")
    assert [tuple(r) for r in check_unique(df, "k").collect()] == [("a ", 2)]


def test_empty_table_passes(spark):
    empty = spark.createDataFrame([], "id bigint")
    report = run_checks({"t": empty}, [Check("t", "id", UNIQUE), Check("t", "id", NOT_NULL)]).collect()
    assert sorted((r.check_name, r.failures, r.passed) for r in report) == [("not_null", 0, True), ("unique", 0, True)]


def test_starter_models_and_their_checks(spark):
    first = first_model(spark)
    second = second_model(first)
    assert sorted(first.collect(), key=lambda r: (r.id is not None, r.id)) == [(None,), (1,)]
    assert second.collect() == [(1,)]
    checks = [Check(m, "id", c) for m in ("my_first_dbt_model", "my_second_dbt_model") for c in (UNIQUE, NOT_NULL)]
    report = run_checks({"my_first_dbt_model": first, "my_second_dbt_model": second}, checks).collect()
    failed = [(r.model, r.check_name, r.failures) for r in report if not r.passed]
    assert failed == [("my_first_dbt_model", "not_null", 1)]
    assert sum(r.passed for r in report) == 3


def test_relational_blocks(spark):
    rows = literal_rows(spark, "id bigint", {"id": 1}, {"id": None})
    assert sorted(union_all(rows, rows).collect(), key=lambda r: (r.id is not None, r.id)) == [(None,), (None,), (1,), (1,)]
    assert filter_equals(rows, "id", 1).collect() == [(1,)]
    assert filter_not_null(rows, "id").collect() == [(1,)]
    df = spark.createDataFrame([("b", 2), ("Drink", 1), ("drink", 1), (None, 3)], "k string, v bigint")
    assert [r.k for r in preview(df, 3, ["k"]).collect()] == [None, "Drink", "b"]


def test_build_all_models(spark, scratch):
    lake = Lake(scratch)
    customers = spark.createDataFrame([("c1", "Ann"), ("c1", "Ann"), ("c2", None)], "string_field_0 string, string_field_1 string")
    # A made-up envelope of one item.
    items = spark.createDataFrame([(bytearray(b"{'id': 'i1', 'order_id': 'o1', 'sku': 'S'}"), 5)], "message binary, timestamp bigint")
    materialize_table(customers, "raw_batch.customers", lake.table_location("raw_batch.customers"))
    materialize_table(items, "raw_streaming.items", lake.table_location("raw_streaming.items"))
    got = {tuple(r) for r in build_all_models(spark, lake).collect()}
    assert got == {
        ("base_raw_batch__customers", "table", 3),
        ("base_raw_streaming__items", "table", 1),
        ("my_first_dbt_model", "table", 2),
        ("my_second_dbt_model", "view", 1),
    }


def test_profiles_of_an_empty_table(spark):
    from larder.operators.profile import approx_profile_columns, profile_columns, table_shape

    empty = spark.createDataFrame([], "a string, b bigint")
    assert {tuple(r) for r in table_shape({"t": empty}).collect()} == {("t", 0, 2)}
    assert {tuple(r) for r in profile_columns({"t": empty}).collect()} == {("t", "a", 0, 0, 0), ("t", "b", 0, 0, 0)}
    assert {tuple(r) for r in approx_profile_columns({"t": empty}).collect()} == {("t", "a", 0, 0, 0.0), ("t", "b", 0, 0, 0.0)}
