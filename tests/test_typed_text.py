"""Typed loads of CSV files written by the tests; their contents are made up."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from ledgerforge.sources.typed_text import TypedTable

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.DecimalType(6, 2)),
        T.StructField("day", T.DateType()),
        T.StructField("at", T.TimestampNTZType()),
        T.StructField("delivered", T.StringType(), False),
    ]
)
HEADER = "id,name,price,day,at,delivered\n"
GOOD = '7,plain,1.50,2026-01-05,2026-01-05 10:00:00,x\n'
GOOD_ROW = (7, "plain", Decimal("1.50"), dt.date(2026, 1, 5), dt.datetime(2026, 1, 5, 10), "x")


def load(spark, folder, *files, **options):
    delivery = os.path.join(folder, "delivery")
    os.makedirs(delivery)
    for i, text in enumerate(files):
        with open(os.path.join(delivery, f"{i}.csv"), "w", encoding="utf-8", newline="") as file:
            file.write(text)
    table = TypedTable(spark, os.path.join(folder, "loaded"), SCHEMA)
    table.load(delivery, **options)
    return table


def test_texts_stay_as_delivered(spark, scratch):
    lines = [
        '1,,,,,x\n',
        '2,"",,,,""\n',
        '3," two\nlines, ""quoted""\r\nand\rmore ",,,,"  x "\n',
        '4,\\N \\" é漢,,,,NULL\n',
        '4,\\N \\" é漢,,,,NULL\n',
    ]
    expected = [
        (1, None, "x"), (2, "", ""), (3, ' two\nlines, "quoted"\r\nand\rmore ', "  x "), (4, '\\N \\" é漢', "NULL"), (4, '\\N \\" é漢', "NULL"),
    ]
    table = load(spark, scratch, HEADER + "".join(lines[:2]), HEADER + "".join(lines[2:]), HEADER)
    assert sorted(map(tuple, table.loaded().select("id", "name", "delivered").collect())) == expected
    assert table.loaded().schema.simpleString() == SCHEMA.simpleString()
    assert tuple(table.counts().first()) == (5, 5, 0)


MISFITS = {
    "text in a number": ("n/a,b,1.50,2026-01-05,2026-01-05 10:00:00,x", ["id"]),
    "required value missing": (",b,1.50,,,", ["id", "delivered"]),
    "fraction in a whole number": ("1.5,b,,,,x", ["id"]),
    "number out of range": ("99999999999999999999,b,12345.00,,,x", ["id", "price"]),
    "too many places": ("1,b,1.505,,,x", ["price"]),
    "empty text in a number": ('1,b,"",,,x', ["price"]),
    "padded number": ("1,b, 1.50,,,x", ["price"]),
    "no such day": ("1,b,,2026-02-30,,x", ["day"]),
    "shortened times": ("1,b,,2026,2026-01-05,x", ["day", "at"]),
}


@pytest.mark.parametrize("kind", MISFITS)
def test_misfits_are_set_aside_whole(spark, scratch, kind):
    line, faults = MISFITS[kind]
    table = load(spark, scratch, HEADER + GOOD + line + "\n" + GOOD)
    assert list(map(tuple, table.loaded().collect())) == [GOOD_ROW] * 2
    (row,) = table.set_aside().collect()
    assert row.faults == faults and row.broken_line is None
    assert tuple(row)[:6] == tuple(None if field == "" else field.strip('"') for field in line.split(","))
    assert tuple(table.counts().first()) == (3, 2, 1)


@pytest.mark.parametrize("line", ["1,b", "1,b,1.50,2026-01-05,2026-01-05 10:00:00,x,more"])
@pytest.mark.parametrize("line_breaks", [True, False])
def test_rows_with_other_numbers_of_fields(spark, scratch, line, line_breaks):
    table = load(spark, scratch, HEADER + GOOD + line + "\n" + GOOD, line_breaks=line_breaks)
    assert list(map(tuple, table.loaded().collect())) == [GOOD_ROW] * 2
    (row,) = table.set_aside().collect()
    assert row.faults == SCHEMA.names and row.broken_line.strip() == line


def test_zeros_after_the_last_place_fit(spark, scratch):
    table = load(spark, scratch, HEADER + "1,b,1.5000,,,x\n+2,b,-.5,,,x\n")
    assert sorted(map(tuple, table.loaded().select("id", "price").collect())) == [(1, Decimal("1.50")), (2, Decimal("-0.50"))]


def test_other_header_adds_nothing(spark, scratch):
    table = load(spark, scratch, HEADER + GOOD)
    other = os.path.join(scratch, "other")
    os.makedirs(other)
    with open(os.path.join(other, "a.csv"), "w") as file:
        file.write("id,price,name,day,at,delivered\n" + GOOD)
    with pytest.raises(Exception, match="header"):
        table.load(other)
    assert tuple(table.counts().first()) == (1, 1, 0)
