"""Raw CSV extracts: reading them untouched with their file order, and
writing them with padding and commas intact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_raw_csv(spark: SparkSession, path: str, columns: list[str], multi_line: bool = False) -> DataFrame:
    """Bronze read: header row, comma-delimited, every column text, nothing trimmed.

    ``columns`` names the file's columns in header order (the header line
    itself is skipped). Each row also carries ``source_file`` and
    ``line_order``: the file and a number increasing with the line's position
    in it (file split start, then position within the split), so order-
    dependent cleaning can run after any shuffle. Spark skips blank lines; a
    line of only commas is kept as nulls.

    With ``multi_line`` quoted fields may hold line breaks; each file is then
    read by one task, as Spark can't split it.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    rows = (spark.read.schema(schema)
            .option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("quote", '"').option("escape", '"')
            .option("mode", "PERMISSIVE")
            .option("multiLine", multi_line)
            .csv(path))
    return rows.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.struct(F.col("_metadata.file_block_start").alias("block"),
                 F.monotonically_increasing_id().alias("pos")).alias("line_order"),
        *columns)


def csv_field(c) -> Column:
    """Render one CSV field: quoted (with doubled quotes) only when it holds a
    comma, a quote or a line break; padding is kept; null is empty."""
    col = F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))
    needs = col.rlike('[,"\\r\\n]')
    quoted = F.concat(F.lit('"'), F.regexp_replace(col, '"', '""'), F.lit('"'))
    return F.when(needs, quoted).otherwise(col)


def write_raw_csv(lines: DataFrame, path: str, header: list[str], order: str,
                  fields: list[str], trailing_blank_line: bool = True) -> str:
    """Write rows as one CSV extract file in ``order``, untrimmed.

    Spark's CSV writer trims padding and cannot emit a blank line, so each
    line is rendered as text and written with the text writer, the header
    first. An extract is one file by nature; it is written by one task.
    """
    spark = lines.sparkSession
    body = lines.select(F.col(order).cast("double").alias("_o"),
                        F.concat_ws(",", *[csv_field(f) for f in fields]).alias("value"))
    head = spark.createDataFrame([(float("-inf"), ",".join(header))], "_o double, value string")
    parts = [head, body]
    if trailing_blank_line:
        parts.append(spark.createDataFrame([(float("inf"), "")], "_o double, value string"))
    text = parts[0]
    for p in parts[1:]:
        text = text.unionByName(p)
    text.coalesce(1).sortWithinPartitions("_o").select("value").write.mode("errorifexists").text(path)
    return path
