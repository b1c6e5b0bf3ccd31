"""Text deliveries loaded under a declared schema, with rows that don't fit set aside.

A delivery is a folder of CSV files: a header line, fields in quotes where they
hold a comma, a quote or a line break, quotes doubled.  An empty field without
quotes is NULL, one in quotes is the empty string.  Nothing is inferred from
the data: the header must name the declared columns, in order.

A load is written once, to ``<target>/fits=true`` and ``<target>/fits=false``,
so that reading either side never touches the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A field that stands for NULL inside the CSV reader; noncharacters never occur in text meant for exchange.
_NULL = "\uffff\ufffe"
_BROKEN = "_broken_line"

# What a text must look like where casts would also take shortened or padded forms.
_SHAPES = {
    T.DateType: r"^\d{4}-\d{2}-\d{2}$",
    T.TimestampType: r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$",
    T.TimestampNTZType: r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$",
    T.DecimalType: r"^[+-]?(\d+(\.\d*)?|\.\d+)$",
    T.BooleanType: r"^(true|false)$",
}
for _whole in (T.ByteType, T.ShortType, T.IntegerType, T.LongType):
    _SHAPES[_whole] = r"^[+-]?\d+$"


def typed(text: Column, data_type: T.DataType) -> Column:
    """``text`` as a value of ``data_type``, or NULL where it isn't one.

    A decimal with more places than its type is no value of it, rather than
    one to be rounded.
    """
    if isinstance(data_type, T.StringType):
        return text
    value = text.try_cast(data_type)
    fits = text.rlike(_SHAPES[type(data_type)]) if type(data_type) in _SHAPES else F.lit(True)
    if isinstance(data_type, T.DecimalType):
        fits &= ~text.rlike(r"\.\d{%d,}[1-9]" % data_type.scale)
    return F.when(fits, value)


def read_delivery(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = True) -> DataFrame:
    """Every data row of a delivery: ``delivered`` (its fields as text), ``broken_line`` and ``faults``.

    ``faults`` names the columns whose text isn't of the declared type, or is
    NULL though the schema declares the column not nullable.  A row with too
    many or too few fields has all columns at fault, and ``broken_line`` holds
    its text.  Fields may hold line breaks; a file is then read by one task, so
    large tables should come in several files.  Without ``line_breaks`` large
    files are split.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema] + [T.StructField(_BROKEN, T.StringType())])
    rows = spark.read.csv(
        path, schema=texts, header=True, enforceSchema=False, quote='"', escape='"', lineSep="\n", multiLine=line_breaks,
        nullValue=_NULL, emptyValue="", columnNameOfCorruptRecord=_BROKEN, mode="PERMISSIVE",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )

    def at_fault(field: T.StructField) -> Column:
        text = F.col(f"`{field.name}`")
        misfit = text.isNotNull() & typed(text, field.dataType).isNull()
        missing = F.lit(False) if field.nullable else text.isNull()
        return F.when(misfit | missing | F.col(_BROKEN).isNotNull(), F.lit(field.name))

    return rows.select(
        F.struct(*[F.col(f"`{f.name}`") for f in schema]).alias("delivered"), F.col(_BROKEN).alias("broken_line"),
        F.array_compact(F.array(*[at_fault(f) for f in schema])).alias("faults"),
    )


class TypedTable:
    """A table loaded from text deliveries under a declared schema."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema
        delivered = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
        self._stored = T.StructType(
            [T.StructField("delivered", delivered), T.StructField("broken_line", T.StringType())]
            + [T.StructField("faults", T.ArrayType(T.StringType()))]
            + [T.StructField("row", T.StructType([T.StructField(f.name, f.dataType) for f in schema]))]
            + [T.StructField("fits", T.BooleanType())]
        )

    def load(self, delivery: str, line_breaks: bool = True) -> None:
        """Add the rows of a delivery; raises if a header doesn't match, and then adds nothing."""
        rows = read_delivery(self.spark, delivery, self.schema, line_breaks)
        fits = F.size("faults") == 0
        row = F.struct(*[typed(F.col(f"delivered.`{f.name}`"), f.dataType).alias(f.name) for f in self.schema])
        rows = rows.select(
            F.when(~fits, F.col("delivered")).alias("delivered"), "broken_line", "faults", F.when(fits, row).alias("row"),
            fits.alias("fits"),
        )
        rows.write.mode("append").partitionBy("fits").parquet(self.path)

    def _rows(self, fits: bool) -> DataFrame:
        return self.spark.read.schema(self._stored).parquet(self.path).where(F.col("fits") == fits)

    def loaded(self) -> DataFrame:
        """The rows that fit, with the declared columns and types."""
        return self._rows(True).select(*[F.col(f"row.`{f.name}`") for f in self.schema])

    def set_aside(self) -> DataFrame:
        """The other rows, every field as delivered, with ``faults`` (columns) and ``broken_line``."""
        return self._rows(False).select(*[F.col(f"delivered.`{f.name}`") for f in self.schema], "faults", "broken_line")

    def counts(self) -> DataFrame:
        """One row: n_lines, n_loaded, n_set_aside."""
        fits = self.spark.read.schema(self._stored).parquet(self.path).select("fits")
        return fits.agg(
            F.count("*").alias("n_lines"), F.count_if("fits").alias("n_loaded"), F.count_if(~F.col("fits")).alias("n_set_aside")
        )
