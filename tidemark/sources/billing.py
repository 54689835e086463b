"""The billing database's metering-point accounting table and its change topic.

Every billing field is stored as text. Change messages are flat JSON objects
holding the row image plus ``eventType`` and ``tableName``; a message is
identified by (topic, partition, offset), and redelivered copies count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of the metering-point accounting table hs_jldxx (136, alphabetical); GZDBH is the key.
METERING_POINT_COLUMNS = [
    "BQCBCS", "BSFTFSDM", "BSJFBZ", "BZ", "CBJHBH", "CBQDBH", "CBRQ", "CBZQ", "CDZXLDF", "CJSBZ",
    "CJSJ", "CTBBDM", "CXDM", "CYTZDF", "CZCS", "CZNY", "CZRBS", "CZSJ", "DBKJBZ", "DDDF", "DFNY",
    "DJ", "DJBBBH", "DJCLBH", "DJDM", "DLDBZ", "DLFTGS", "DLJSFSDM", "DQBM", "DWBM", "DYBH",
    "DYZH", "FGZS", "FJFHJ", "FSJFBZ", "FXRQ", "GDDWBM", "GDLL", "GLBH", "GLYSBZDM", "GLYSKHFSDM",
    "GTSYDL", "GZDBH", "HCRQ", "HSZTDM", "HYFLDM", "JBDF", "JBDFFTFS", "JBDFFTZ", "JBDFJSFSDM",
    "JBFDJ", "JFDL", "JFRL", "JFXL", "JFYXJ", "JLDBH", "JLDCBSXH", "JLDXH", "JLDYDJDM", "JLDYTDM",
    "JLDZTDM", "JLFSDM", "JSBZ", "JSHH", "JSLXDM", "JSRQ", "JTDLBL", "JTLX", "JTNF", "KFRQ",
    "KJXBDL", "LTDF", "LTDFJSFS", "MFDL", "NLJDL", "PJLXDM", "PTBBDM", "SCCBRQ", "SCDL", "SCGZDBH",
    "SJLL", "SJLX", "TBDF", "TBGZDBH", "TCDM", "TCJSSJ", "TCKSSJ", "TCLJDF", "TQBS", "TZXS",
    "WGBSDL", "WGBSXYZ", "WGCJDL", "WGFBKJDL", "WGFTDL", "WGHBDL", "WGTBDL", "WGXSDL", "WGXSJSZ",
    "WGZDL", "WYJJSFSDM", "XLHDZ", "XLXDBS", "XSFTBZ", "XSFTXYZ", "XSJFBZ", "XSJSFSDM", "YCBCS",
    "YDDZ", "YDLBDM", "YDRL", "YDTS", "YGBSDL", "YGBSXYZ", "YGCJDL", "YGDDL", "YGFBKJDL", "YGFTDL",
    "YGHBDL", "YGTBDL", "YGXSDL", "YGXSJSZ", "YGZDBH", "YGZDL", "YHBH", "YHLBDM", "YHMC",
    "YHWYJQSR", "YHZTDM", "YSDF", "YWLBDM", "YXBZ", "ZBJLDBH", "ZDF", "ZJRL", "ZJSL",
]
METERING_POINT_KEY = "GZDBH"
EVENT_TYPE = "eventType"
TABLE_NAME = "tableName"
MESSAGE_ID = ["topic", "partition", "offset"]


def json_object_fields(text: str) -> F.Column:
    """Field names of a text that is one JSON object and nothing else; null for any other text.

    The parsers stop at the end of the first value. Text after it would end
    either an object or an array around it early, but not both.
    """
    inside = (F.size(F.json_object_keys(F.concat(F.lit('{"":'), text, F.lit("}")))) == 1) & (
        F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
    return F.when(inside, F.json_object_keys(text))


def change_log(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Parse change messages once: add ``fields`` (map of field name to text,
    null when the value is not a JSON object), ``valid`` and ``n_keys``.

    Copies of a message (same topic, partition and offset) are kept once.
    Consumers whose result a copy cannot change (replicas ordered by offset),
    or that skip copies themselves (streams), pass ``dedupe=False``.
    Field names and values are case-sensitive and kept as text.
    """
    unique = messages.dropDuplicates(MESSAGE_ID) if dedupe else messages
    parsed = unique.withColumn("_keys", json_object_fields("value")).withColumn(
        "fields", F.from_json("value", "map<string,string>"))
    valid = F.col("_keys").isNotNull() & F.col("fields").isNotNull()
    return (parsed.withColumn("valid", valid)
                  .withColumn("fields", F.when(valid, F.col("fields")))
                  .withColumn("n_keys", F.when(valid, F.size("_keys")).cast("int"))
                  .drop("_keys"))


def field(name: str) -> F.Column:
    """A field of a parsed message by exact name; null when absent or JSON null."""
    return F.try_element_at(F.col("fields"), F.lit(name))


def has_field(name: str) -> F.Column:
    return F.coalesce(F.map_contains_key(F.col("fields"), F.lit(name)), F.lit(False))


def message_order() -> F.Column:
    """Order of one key's messages: its offset (a key's messages share a partition)."""
    return F.struct(F.col("offset"), F.col("partition"))


def topic_order() -> list[str]:
    """Order of messages across partitions: producer time, then partition and offset."""
    return ["ts", "partition", "offset"]


def row_image(columns: list[str] | None = None) -> list[F.Column]:
    """The message's fields projected onto the table's columns (missing give null)."""
    return [field(c).alias(c) for c in (columns or METERING_POINT_COLUMNS)]
