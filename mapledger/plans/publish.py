"""File outputs of the reports and layers, in the formats the dashboard reads.

Monthly JSON carries months as epoch milliseconds; the top-countries JSON
nests ``[name, count]`` pairs, which mix types, so that text is assembled
with string functions; layers are GeoJSON or newline-delimited GeoJSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapledger.functions import dates
from mapledger.sources import sinks


def monthly_json(df: DataFrame, path: str) -> None:
    """JSON array of monthly records, ``month`` as epoch milliseconds."""
    out = df.withColumn("month", dates.epoch_millis(F.col("month")))
    sinks.write_json_array(out, path, ["month"])


def top_countries_json(top: DataFrame, path: str) -> None:
    """``[{month: "yyyy-MM-dd", top_countries: [[name, all_feats], ...]}, ...]``."""
    name = F.regexp_extract(F.to_json(F.array(F.col("edit_country"))), r"^\[(.*)\]$", 1)
    pair = F.concat(F.lit("["), name, F.lit(","), F.col("all_feats").cast("string"), F.lit("]"))
    per_month = (top.groupBy("month")
                 .agg(F.sort_array(F.collect_list(F.struct("rank", pair.alias("p")))).alias("_pairs"))
                 .select(F.col("month").alias("_k"),
                         F.concat(F.lit('{"month":"'), dates.iso_date(F.col("month")),
                                  F.lit('","top_countries":['),
                                  F.concat_ws(",", F.col("_pairs").getField("p")), F.lit("]}")).alias("_v")))
    sinks.write_single_file(sinks.framed_lines(per_month, "[", "]"), path, lambda w, p: w.text(p))


def chapter_index_jsonp(index: DataFrame, path: str, var: str = "chapters") -> None:
    """The chapter list as a JavaScript assignment, sorted by chapter name."""
    sinks.write_json_array(index, path, ["chapter", "chapter_id"], prefix=f"var {var} = ")
