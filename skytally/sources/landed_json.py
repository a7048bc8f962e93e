"""Records that landed as JSON lines, with malformed ones set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

MALFORMED = "malformed_text"


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One row per line under `path`: the columns of `schema`, and `malformed_text`.

    A line is malformed if it is not one complete JSON object or if a value
    does not fit its column; its text is then kept as it landed and all other
    columns are NULL. Fields that `schema` does not name are ignored, missing
    ones are NULL. Blank lines are no records.
    """
    lines = spark.read.option("lineSep", "\n").text(path).where(F.trim("value") != "")
    marked = StructType([*schema.fields, StructField(MALFORMED, StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": MALFORMED}
    rows = lines.select("value", F.from_json("value", marked, options).alias("record"))
    # The record's parser stops after the first complete value. As the only element of an array, an object must fill its line.
    alone = F.json_array_length(F.concat(F.lit("["), "value", F.lit("]"))) == 1
    whole = F.trim("value").startswith("{") & F.trim("value").endswith("}") & alone
    sound = whole & F.col("record").isNotNull() & F.col(f"record.{MALFORMED}").isNull()
    return rows.select(
        *(F.when(sound, F.col("record").getField(f.name)).alias(f.name) for f in schema), F.when(~F.coalesce(sound, F.lit(False)), F.col("value")).alias(MALFORMED)
    )
