"""Text and file readers: click streams, web-server logs, device lines.

Each reader declares its schema rather than inferring it, and returns a
:class:`Split` so that malformed input is kept apart instead of silently lost.
Parsing uses built-in expressions only, so a reader is a single narrow stage
that Spark fuses with whatever follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType)

from tidemark.functions import parse_utc
from tidemark.sources.split import Split

BEHAVIOR_SCHEMA = StructType([
    StructField("user_id", LongType()),
    StructField("item_id", LongType()),
    StructField("category_id", IntegerType()),
    StructField("behavior", StringType()),
    StructField("ts", LongType()),
])

AD_CLICK_SCHEMA = StructType([
    StructField("user_id", LongType()),
    StructField("ad_id", LongType()),
    StructField("province", StringType()),
    StructField("city", StringType()),
    StructField("ts", LongType()),
])

ORDER_EVENT_SCHEMA = StructType([
    StructField("order_id", StringType()),
    StructField("action", StringType()),
    StructField("tx_id", StringType()),
    StructField("ts", LongType()),
])

ACCESS_TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss"
DEVICE_HOUR_PATTERN = "yyyyMMddHH"


def load_table(spark: SparkSession, table_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read one Parquet table of a table folder, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")


def behavior_rows(raw: DataFrame) -> Split:
    """Bind click-stream rows (user, item, category, behaviour, epoch seconds).

    Rows missing the user, item or time are invalid and set aside; the others
    are kept unchanged, with ``ts`` turned into an event-time timestamp.
    """
    typed = raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in BEHAVIOR_SCHEMA])
    valid = F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("ts").isNotNull()
    rows = typed.where(valid).withColumn("ts", F.timestamp_seconds("ts"))
    return Split(rows, typed.where(~valid))


def read_behavior_csv(spark: SparkSession, path: str) -> Split:
    """Headerless five-field CSV click stream, read with its fixed schema."""
    raw = spark.read.schema(BEHAVIOR_SCHEMA).option("header", "false").option("mode", "PERMISSIVE").csv(path)
    return behavior_rows(raw)


def access_log_rows(lines: DataFrame, line_col: str = "line") -> Split:
    """Split web-server log lines on single spaces and keep fields 0, 3 and 6.

    A line is valid when it has at least seven fields and field 3 parses as
    ``dd/MM/yyyy:HH:mm:ss`` (UTC). Text is kept as is: no trimming or decoding.
    Invalid lines go to the side output with their text.
    """
    fields = F.split(F.col(line_col), " ", -1)
    parsed = lines.select(
        F.col(line_col).alias("line"),
        F.get(fields, 0).alias("ip"),
        F.when(F.size(fields) >= 7, parse_utc(F.get(fields, 3), ACCESS_TIME_PATTERN)).alias("ts"),
        F.get(fields, 6).alias("url"),
    )
    ok = F.col("ts").isNotNull()
    return Split(parsed.where(ok).select("ip", "ts", "url"), parsed.where(~ok).select("line"))


def device_line_rows(lines: DataFrame, line_col: str = "line") -> Split:
    """Parse ``device,yyyyMMddHH,value`` lines into (device, ts, value).

    Valid lines have exactly three comma-separated fields, an hour field of
    exactly ten digits naming a real UTC date and an hour 00-23, and a value
    that is an optional minus sign and digits fitting an int. Nothing is
    trimmed, so a field with spaces is invalid.
    """
    fields = F.split(F.col(line_col), ",", -1)
    hour_text = F.get(fields, 1)
    value_text = F.get(fields, 2)
    parsed = lines.select(
        F.col(line_col).alias("line"),
        F.get(fields, 0).alias("device"),
        F.when((F.size(fields) == 3) & hour_text.rlike(r"^[0-9]{10}\z"),
               parse_utc(hour_text, DEVICE_HOUR_PATTERN)).alias("ts"),
        F.when(value_text.rlike(r"^-?[0-9]+\z"), value_text.try_cast("int")).alias("value"),
    )
    ok = F.col("ts").isNotNull() & F.col("value").isNotNull()
    return Split(parsed.where(ok).select("device", "ts", "value"), parsed.where(~ok).select("line"))


def delimited_rows(lines: DataFrame, schema: StructType, sep: str = ",",
                   line_col: str = "value") -> Split:
    """Turn a feed of delimited text lines into typed rows of ``schema``.

    Lines that do not give a value for every non-nullable field are set aside.
    """
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    parsed = lines.select(F.col(line_col).alias("line"),
                          F.from_csv(F.col(line_col), ddl, {"sep": sep, "mode": "PERMISSIVE"}).alias("r"))
    required = [f.name for f in schema if not f.nullable] or [schema[0].name]
    ok = F.lit(True)
    for name in required:
        ok = ok & F.col(f"r.{name}").isNotNull()
    return Split(parsed.where(ok).select("r.*"), parsed.where(~ok).select("line"))
