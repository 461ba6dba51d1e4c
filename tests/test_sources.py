"""CSV landing and loading, Avro archives and catalog tables."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.lake import Lake
from larder.plans.raw_layer import load_avro_append, load_csv_append
from larder.sources.avro import scan_avro_glob, write_avro
from larder.sources.csv import (
    land_snapshot,
    scan_csv_inferred,
    scan_csv_positional,
    scan_csv_strings,
    write_csv,
)
from larder.sources.tables import SchemaMismatch, drop_table_entry, materialize_table, materialize_view


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


# Made-up product rows with CRLF endings, quoted commas, doubled quotes and
# edge spaces.
PRODUCTS = (
    'sku,name,type,price,description\r\n'
    'JAF-001,nutellaphone who dis? ,jaffle,1100,"x, y "\r\n'
    'BEV-001,"say ""hi""",beverage,007,\r\n'
    'BEV-002,  lead,beverage,,""\r\n'
)


def test_strings_keep_values(spark, scratch):
    df = scan_csv_strings(spark, write(f"{scratch}/p.csv", PRODUCTS))
    assert [tuple(r) for r in df.collect()] == [
        ("JAF-001", "nutellaphone who dis? ", "jaffle", "1100", "x, y "),
        ("BEV-001", 'say "hi"', "beverage", "007", ""),
        ("BEV-002", "  lead", "beverage", "", ""),
    ]


def test_detected_types(spark, scratch):
    text = "id,rate,flag,at,n\r\na,0.0625,False,2020-01-02T00:00:00,7\r\nb,0.04,True,2021-03-04T05:06:07,\r\n"
    df = scan_csv_inferred(spark, write(f"{scratch}/s.csv", text))
    assert df.dtypes == [("id", "string"), ("rate", "double"), ("flag", "boolean"), ("at", "timestamp"), ("n", "bigint")]
    row = df.orderBy("id").collect()[0]
    assert (row.rate, row.flag, row.n, str(row.at)) == (0.0625, False, 7, "2020-01-02 00:00:00")


def test_positional_names(spark, scratch):
    df = scan_csv_positional(spark, write(f"{scratch}/c.csv", "a,b\r\nx,1\r\ny,2\r\n"))
    assert df.columns == ["string_field_0", "string_field_1"]
    assert [tuple(r) for r in df.collect()] == [("x", "1"), ("y", "2")]


def test_land_replaces_and_keeps_values(spark, scratch):
    dest = Lake(scratch).landing("products")
    assert land_snapshot(spark, write(f"{scratch}/a.csv", PRODUCTS), dest) == 3
    assert land_snapshot(spark, write(f"{scratch}/b.csv", "sku,name\r\nZ, z \r\n"), dest) == 1
    assert [tuple(r) for r in scan_csv_strings(spark, dest).collect()] == [("Z", " z ")]


def test_unreadable_source_leaves_landing(spark, scratch):
    dest = Lake(scratch).landing("products")
    land_snapshot(spark, write(f"{scratch}/a.csv", PRODUCTS), dest)
    # A made-up broken file: the second data line has an extra field.
    bad = write(f"{scratch}/bad.csv", "sku,name\r\nA,a\r\nB,b,extra\r\n")
    with pytest.raises(Exception):
        land_snapshot(spark, bad, dest)
    with pytest.raises(Exception):
        land_snapshot(spark, f"{scratch}/missing.csv", dest)
    assert scan_csv_strings(spark, dest).count() == 3


def test_load_appends_and_rejects_mismatch(spark, scratch):
    table = "raw_batch.products_test"
    drop_table_entry(spark, table)
    src = write(f"{scratch}/p.csv", PRODUCTS)
    loc = Lake(scratch).table_location(table)
    assert load_csv_append(spark, src, table, location=loc) == 3
    assert load_csv_append(spark, src, table, location=loc) == 3
    assert spark.table(table).count() == 6
    assert dict(spark.table(table).dtypes)["price"] == "bigint"
    fractional = write(f"{scratch}/f.csv", "sku,name,type,price,description\r\nX,x,t,2.7,d\r\n")
    extra = write(f"{scratch}/e.csv", "sku,name,type,price,description,more\r\nX,x,t,2,d,m\r\n")
    for bad in (fractional, extra):
        with pytest.raises(Exception):
            load_csv_append(spark, bad, table, location=loc)
    assert spark.table(table).count() == 6


def test_positional_load_rejects_other_width(spark, scratch):
    table = "raw_batch.customers_test"
    drop_table_entry(spark, table)
    loc = Lake(scratch).table_location(table)
    load_csv_append(spark, write(f"{scratch}/c.csv", "id,name\r\nc1, Ann\r\n"), table, positional=True, location=loc)
    with pytest.raises(SchemaMismatch):
        load_csv_append(spark, write(f"{scratch}/d.csv", "id,name,x\r\nc1,a,b\r\n"), table, positional=True, location=loc)
    assert [tuple(r) for r in spark.table(table).collect()] == [("c1", " Ann")]


def test_avro_without_extension_and_empty_glob(spark, scratch):
    df = spark.createDataFrame([(bytearray(b"a"), 1), (bytearray(b""), 2)], "message binary, timestamp bigint")
    write_avro(df.repartition(2), f"{scratch}/arch")
    files = [f for f in os.listdir(f"{scratch}/arch") if f.endswith(".avro")]
    os.rename(f"{scratch}/arch/{files[0]}", f"{scratch}/arch/{files[0][:-5]}")
    got = scan_avro_glob(spark, f"{scratch}/arch/part-*")
    assert sorted((bytes(r.message), r.timestamp) for r in got.collect()) == [(b"", 2), (b"a", 1)]
    with pytest.raises(Exception):
        scan_avro_glob(spark, f"{scratch}/nothing/*").collect()
    table = "raw_streaming.items_test"
    drop_table_entry(spark, table)
    loc = Lake(scratch).table_location(table)
    assert load_avro_append(spark, f"{scratch}/arch/part-*", table, loc) == 2
    assert load_avro_append(spark, f"{scratch}/arch/part-*", table, loc) == 2
    with pytest.raises(Exception):
        load_avro_append(spark, f"{scratch}/nothing/*", table, loc)
    assert spark.table(table).count() == 4


def test_table_replaced_and_view_follows(spark, scratch):
    name = "staging.replace_test"
    loc = Lake(scratch).table_location(name)
    materialize_table(spark.range(3).withColumnRenamed("id", "x"), name, loc)
    view = materialize_view(spark, f"SELECT x FROM {name} WHERE x > 0", "staging.replace_test_view")
    assert sorted(r.x for r in view.collect()) == [1, 2]
    materialize_table(spark.range(10, 12).withColumnRenamed("id", "x"), name, loc)
    assert sorted(r.x for r in spark.table("staging.replace_test_view").collect()) == [10, 11]
    # a model may read the table it replaces
    materialize_table(spark.table(name).select((F.col("x") + 1).alias("x")), name, loc)
    assert sorted(r.x for r in spark.table(name).collect()) == [11, 12]


def test_build_raw_layer_lands_and_loads_everything(spark, scratch):
    from larder.plans.raw_layer import build_raw_layer

    lake = Lake(f"{scratch}/lake")
    for table in ("raw_batch.customers", "raw_batch.products", "raw_batch.stores", "raw_batch.supplies",
                  "raw_streaming.items", "raw_streaming.orders"):
        drop_table_entry(spark, table)
    # Made-up snapshots, one or two rows each.
    sources = {
        "customers": write(f"{scratch}/src/c.csv", "id,name\r\nc1,Ann\r\nc2,\r\n"),
        "products": write(f"{scratch}/src/p.csv", PRODUCTS),
        "stores": write(f"{scratch}/src/s.csv", "id,name,opened_at,tax_rate\r\ns1,Main ,2016-09-01T00:00:00,0.0625\r\n"),
        "supplies": write(f"{scratch}/src/u.csv", "id,name,cost,perishable,sku\r\nSUP-1,bun,12,True,JAF-001\r\n"),
    }
    env = spark.createDataFrame([(bytearray(b"{'id': 'x'}"), 1)], "message binary, timestamp bigint")
    write_avro(env, lake.archive("items"))
    write_avro(env.union(env), lake.archive("orders"))
    report = {r.table_name: r.rows_loaded for r in build_raw_layer(spark, sources, lake).collect()}
    assert report == {
        "raw_batch.customers": 2, "raw_batch.products": 3, "raw_batch.stores": 1,
        "raw_batch.supplies": 1, "raw_streaming.items": 1, "raw_streaming.orders": 2,
    }
    assert dict(spark.table("raw_batch.supplies").dtypes)["perishable"] == "boolean"
    assert spark.table("raw_batch.customers").columns == ["string_field_0", "string_field_1"]


# Field text without line breaks (a landed snapshot is read line by line).
_field = st.one_of(
    st.none(),
    st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), max_size=20),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(_field, _field), min_size=1, max_size=6))
def test_land_then_read_round_trip(spark, rows):
    import tempfile

    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{run}/src.csv"
    write_csv(spark.createDataFrame(rows, "id string, name string").coalesce(1), src)
    dest = Lake(run).landing("customers")
    assert land_snapshot(spark, src, dest) == len(rows)
    got = sorted(tuple(r) for r in scan_csv_strings(spark, dest).collect())
    assert got == sorted(tuple("" if v is None else v for v in r) for r in rows)


def test_sync_rerun_appends_everything_again(spark, scratch):
    from larder.plans.raw_layer import lake_sources, sync_raw_layer

    lake = Lake(f"{scratch}/lake")
    for table in ("raw_batch.customers", "raw_batch.products", "raw_batch.stores", "raw_batch.supplies",
                  "raw_streaming.items", "raw_streaming.orders"):
        drop_table_entry(spark, table)
    # Made-up landed snapshots and archives.
    write(lake.landing("customers") + "/part-0.csv", "id,name\r\nc1,Ann\r\n")
    write(lake.landing("products") + "/part-0.csv", PRODUCTS)
    write(lake.landing("stores") + "/part-0.csv", "id,name,opened_at,tax_rate\r\ns1,Main,2016-09-01T00:00:00,0.04\r\n")
    write(lake.landing("supplies") + "/part-0.csv", "id,name,cost,perishable,sku\r\nSUP-1,bun,12,False,JAF-001\r\n")
    env = spark.createDataFrame([(bytearray(b"{'id': 'x'}"), 1)], "message binary, timestamp bigint")
    write_avro(env, lake.archive("items"))
    write_avro(env, lake.archive("orders"))
    first = {r.table_name: r.rows_loaded for r in sync_raw_layer(spark, lake_sources(lake), lake).collect()}
    second = {r.table_name: r.rows_loaded for r in sync_raw_layer(spark, lake_sources(lake), lake).collect()}
    assert first == second
    for table, n in first.items():
        assert spark.table(table).count() == 2 * n


def test_empty_source_fails_before_landing(spark, scratch):
    dest = Lake(scratch).landing("stores")
    land_snapshot(spark, write(f"{scratch}/ok.csv", "id,name\r\ns1,Main\r\n"), dest)
    with pytest.raises(Exception):
        land_snapshot(spark, write(f"{scratch}/empty.csv", ""), dest)
    assert [tuple(r) for r in scan_csv_strings(spark, dest).collect()] == [("s1", "Main")]
