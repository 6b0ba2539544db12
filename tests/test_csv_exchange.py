"""CSV files keep every value; exports by month match their manifest."""

import datetime as dt
import os
from glob import glob

import pytest
from compare import diff, duck, rows_of_spark, rows_of_sql

from tillroll.plans import basket_jobs, export_jobs, export_sql
from tillroll.sources import SCHEMAS, MissingColumnError, read_csv
from tillroll.sources.delimited import WRITE, read_csv_by, write_csv_by

# Made up to hold everything that CSV readers tend to change.
TEXTS = [None, "", " ", "  both ", '"', '""', 'a "b" c', "back\\slash", '\\"', "a,b", "line\nbreak", "cr\r\nlf", "\rcr", "\ttab", "#no comment", "NULL", "null", "\U0001f600 好", "'", "x" * 50_000, "\\N", "-", "1.0"]


def write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_every_text_survives(spark, workdir):
    rows = [(i, t, i % 3) for i, t in enumerate(TEXTS * 2)]
    df = spark.createDataFrame(rows, "id long, note string, part int")
    write_csv_by(df, f"{workdir}/out", "part", rows_per_file=7)
    assert sorted(map(tuple, read_csv_by(spark, f"{workdir}/out", df.schema).collect())) == sorted(rows)
    files = glob(f"{workdir}/out/part=1/*.csv")
    assert len(files) > 1 and all(open(f, encoding="utf-8", newline="").readline() == "id,note\n" for f in files)
    write_csv_by(df.where("part = 2"), f"{workdir}/out", "part")
    assert glob(f"{workdir}/out/part=*") == [f"{workdir}/out/part=2"]


def test_orders_from_files_with_different_headers(spark, workdir, odd):
    orders = spark.read.schema(SCHEMAS["shop_orders"]).parquet(f"{odd}/shop_orders.parquet")
    names = {"order_id": "No", "order_ts": "placed, local", "remark": 'the "note"'}
    for i, columns in enumerate((orders.columns, orders.columns[::-1])):
        half = orders.where(f"pmod(order_id, 2) = {i}").selectExpr(*(f"cast({c} as string) as `{names.get(c, c)}`" for c in columns), "'more' as extra")
        half.write.options(**WRITE).csv(f"{workdir}/in/half {i}")
    back = read_csv(spark, [f"{workdir}/in/half {i}" for i in (1, 0)], SCHEMAS["shop_orders"], names, required=("order_id",))
    assert back.schema == orders.schema
    assert sorted(map(repr, back.collect())) == sorted(map(repr, orders.collect()))


def test_files_as_other_programs_write_them(spark, workdir):
    # Made-up exports: byte order mark, quotes everywhere, an empty file, a header alone.
    write_text(f"{workdir}/in/a.csv", '\ufeff"id","note","at"\n"1","a ""quote""","2021-03-28 02:30:00.123456"\n"2","",\n')
    write_text(f"{workdir}/in/b.csv", "note,id\n,3\n")
    write_text(f"{workdir}/in/c.csv", "")
    write_text(f"{workdir}/in/d.csv", "id,note,at\n")
    schema = spark.createDataFrame([], "id int, note string, at timestamp_ntz").schema
    got = {tuple(r) for r in read_csv(spark, f"{workdir}/in", schema, required=("id",)).collect()}
    assert got == {(1, 'a "quote"', dt.datetime(2021, 3, 28, 2, 30, 0, 123456)), (2, "", None), (3, None, None)}
    with pytest.raises(MissingColumnError, match="b.csv"):
        read_csv(spark, f"{workdir}/in", schema, required=("at",))


@pytest.mark.parametrize("text", ["id\nseven\n", "id\n1,2\n", "id\n99999999999\n"])
def test_bad_rows_stop_the_load(spark, workdir, text):
    write_text(f"{workdir}/in/a.csv", text)
    schema = spark.createDataFrame([], "id int").schema
    with pytest.raises(Exception, match="no int|[Mm]alformed"):
        read_csv(spark, f"{workdir}/in", schema).collect()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_manifest_matches_reference_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    want = rows_of_sql(duck(data), export_sql.ORDER_LINES_CSV_EXPORT_SQL)
    got = rows_of_spark(export_jobs.order_lines_csv_export(spark, data))
    assert got == want, diff(got, want)


def test_exported_lines_are_the_categorised_lines(spark, odd, workdir):
    manifest = export_jobs.order_lines_csv_export_to(spark, odd, f"{workdir}/lines", rows_per_file=100).collect()
    flat = basket_jobs.order_items_flat(spark, odd)
    largest = max(manifest, key=lambda r: r.lines)
    assert sum(r.lines for r in manifest) == flat.count()
    assert len(glob(f"{workdir}/lines/year_month={largest.year_month}/*.csv")) >= largest.lines / 100
    schema = spark.createDataFrame([], "order_id long, line_no int, product_id long, leaf string, parent string, quantity int, unit_price double, year_month string").schema
    back = read_csv_by(spark, f"{workdir}/lines", schema).select(flat.columns)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, flat.collect()))
