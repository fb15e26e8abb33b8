"""Profile requests from raw text files.

Each line is one JSON record whose fields are all text, so that quotes,
separators and line breaks inside a value are kept and files can be split at
any line. Fields get the types of the profile log; a text that is no value of
its column's type leaves that field NULL and marks the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayledger.sources.schemas import PROFILE_CHANGE
from stayledger.sources.tables import table_path, write_table

OK, INVALID_VALUE = "OK", "INVALID_VALUE"

# How the text of a type must look; casts alone also take other forms.
_FORMS = {
    T.LongType: r"^[+-]?[0-9]+$",
    T.DateType: r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    T.TimestampNTZType: r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$",
}


def typed(text: Column, kind: T.DataType) -> Column:
    """The value that ``text`` stands for, or NULL."""
    form = _FORMS.get(type(kind))
    return F.when(text.rlike(form), text.try_cast(kind)) if form else text


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """The records of all files under ``path`` in the types of the profile
    log, with ``status`` and the record's ``original`` text.

    Records with the same ``seq`` are taken once; of those without a readable
    one, each different text is. A line that is no record has only NULL fields.
    """
    names = PROFILE_CHANGE.fieldNames()
    as_text = T.StructType([T.StructField(n, T.StringType()) for n in [*names, "_broken"]])
    lines = spark.read.option("lineSep", "\n").text(path).where("trim(value) <> ''")
    record = F.from_json("value", as_text, {"columnNameOfCorruptRecord": "_broken"})
    raw = lines.select(F.col("value").alias("original"), record.alias("r"))
    fields = raw.select("original", "r", *(typed(F.col(f"r.{f.name}"), f.dataType).alias(f.name) for f in PROFILE_CHANGE))
    unreadable = F.col("r").isNull() | F.col("r._broken").isNotNull()
    for n in names:
        unreadable = unreadable | (F.col(f"r.{n}").isNotNull() & F.col(n).isNull())
    marked = fields.withColumn("status", F.when(unreadable, F.lit(INVALID_VALUE)).otherwise(F.lit(OK))).drop("r")
    return marked.withColumn("_same", F.when(F.col("seq").isNull(), F.col("original"))).dropDuplicates(["seq", "_same"]).drop("_same")


def import_requests(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Load the text files under ``path``. Readable requests become the
    profile log ``out``/profile_change.parquet, which the profile jobs take;
    the others go to ``out``/rejected with their original text. Returns all of
    them with their status."""
    write_table(read_requests(spark, path), f"{out}/loaded")
    loaded = spark.read.parquet(f"{out}/loaded")
    write_table(loaded.where(F.col("status") == OK).select(*PROFILE_CHANGE.fieldNames()), table_path(out, "profile_change"))
    write_table(loaded.where(F.col("status") != OK), f"{out}/rejected")
    return loaded.drop("original")
