"""Source code analysis: capitalised identifier counts and class dependencies.

Comments and string literals are treated as code. A *class* is the name of a `.java` file without
its extension; it *depends on* every other class whose name appears as an identifier in its files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.dates import month_start
from linemill.functions.paths import parent_folder, stem
from linemill.functions.text import identifiers
from linemill.jobs.base import JobResult, job, publish_table
from linemill.operators import graph
from linemill.operators.aggregates import top_per_group
from linemill.operators.cells import to_cells
from linemill.operators.skew import lookup_join
from linemill.operators.tokens import identifier_count
from linemill.plans.materialize import materialize
from linemill.sources.inputs import read_line_source
from linemill.sources.versioned import open_cell_table

# Table and column for identifier counts. Existing readers depend on this exact spelling.
COUNT_TABLE = "wordcount"
COUNT_FAMILY = "result"
COUNT_QUALIFIER = "connt"

MONTHLY_LOADS_SCHEMA = (
    "load_month date, cells_written bigint, mentions bigint, cells_left bigint"
)

CLASS_SUFFIX = ".java"

MENTIONS_SCHEMA = (
    "identifier string, file_path string, mentions bigint, "
    "line_count bigint, first_offset bigint, files bigint"
)


def count_mentions_by_file(lines_df: DataFrame) -> DataFrame:
    """Return each identifier's counts and first offset per file, matching `MENTIONS_SCHEMA`."""
    identifiers_df = lines_df.select(
        "file_path", "byte_offset", identifiers("line").alias("found")
    )
    # Concatenate each line's identifiers with their distinct values, so a single aggregation can
    # count both mentions and lines.
    exploded = F.posexplode(F.concat("found", F.array_distinct("found"))).alias(
        "index", "identifier"
    )
    is_mention = F.col("index") < F.array_size("found")
    per_file_df = materialize(
        identifiers_df.select("*", exploded)
        .groupBy("identifier", "file_path")
        .agg(
            F.count_if(is_mention).alias("mentions"),
            F.count_if(~is_mention).alias("line_count"),
            F.min("byte_offset").alias("first_offset"),
        )
    )
    file_counts_df = per_file_df.groupBy("identifier").agg(F.count("*").alias("files"))
    return lookup_join(per_file_df, file_counts_df, ["identifier"])


def get_top_identifiers(lines_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return `(folder, position, identifier, mentions)` for each folder's most used identifiers."""
    counts_df = (
        lines_df.select(parent_folder("file_path").alias("folder"), "line")
        .select("folder", F.explode(identifiers("line")).alias("identifier"))
        .groupBy("folder", "identifier")
        .agg(F.count("*").alias("mentions"))
    )
    top_df = top_per_group(
        counts_df, ["folder"], [F.desc("mentions"), "identifier"], top_n
    )
    return top_df.select("folder", "position", "identifier", "mentions")


def find_class_dependencies(lines_df: DataFrame) -> DataFrame:
    """Return `(class_name, used_class, mentions)` for each dependency between two classes."""
    classes_df = (
        _get_class_lines(lines_df)
        .select(F.col("class_name").alias("used_class"))
        .distinct()
    )
    dependencies_df = lookup_join(
        materialize(_get_referenced_identifiers(lines_df)),
        classes_df,
        ["used_class"],
        "left_semi",
    )
    return dependencies_df.select("class_name", "used_class", "mentions")


def find_unused_classes(lines_df: DataFrame) -> DataFrame:
    """Return `(class_name, files, line_count)` for classes that no other class references."""
    class_sizes_df = (
        _get_class_lines(lines_df)
        .groupBy("class_name")
        .agg(
            F.count_distinct("file_path").alias("files"),
            F.count("*").alias("line_count"),
        )
    )
    referenced_df = (
        _get_referenced_identifiers(lines_df)
        .select(F.col("used_class").alias("class_name"))
        .distinct()
    )
    return class_sizes_df.join(referenced_df, "class_name", "left_anti")


def build_class_graph(lines_df: DataFrame) -> graph.Graph:
    """Build a graph with one node per class and edges from each class to its dependencies."""
    edges_df = materialize(
        _get_referenced_identifiers(lines_df).select("class_name", "used_class")
    )
    return graph.build_graph(_get_class_lines(lines_df).select("class_name"), edges_df)


def rank_classes(class_graph: graph.Graph, iterations: int = 20) -> DataFrame:
    """Return `(class_name, importance)`, where importance is the class's PageRank score."""
    return graph.page_rank(class_graph, iterations).toDF("class_name", "importance")


def find_class_components(class_graph: graph.Graph) -> DataFrame:
    """Return `(class_name, group_name, group_size)`, grouping classes by connected component."""
    return graph.connected_components(class_graph).toDF(
        "class_name", "group_name", "group_size"
    )


def find_circular_dependencies(class_graph: graph.Graph) -> DataFrame:
    """Return `(class_name, cycle_name, cycle_size)` for classes in a dependency cycle."""
    return graph.cycle_groups(class_graph).toDF(
        "class_name", "cycle_name", "cycle_size"
    )


def compute_change_impact(class_graph: graph.Graph, top_n: int = 5) -> DataFrame:
    """Return the transitive dependents of the `top_n` most used classes, with their distances."""
    in_degrees_df = class_graph.edges.frame.groupBy(F.col("dst").alias("id")).count()
    named_degrees_df = lookup_join(in_degrees_df, class_graph.nodes, ["id"])
    most_used_df = (
        named_degrees_df.orderBy(F.desc("count"), "name").limit(top_n).select("name")
    )
    return graph.distances_to(class_graph, most_used_df).toDF(
        "changed_class", "class_name", "distance"
    )


@job
def count_identifiers(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    qualifier: str = COUNT_QUALIFIER,
) -> JobResult:
    """Count capitalised identifiers and overwrite a cell table with one cell per identifier."""
    counts_df = identifier_count(read_line_source(spark, input_path))
    table = open_cell_table(spark, output_path)
    rows_written = table.replace(
        to_cells(counts_df, "word", "count", COUNT_FAMILY, qualifier)
    )
    return JobResult(table.read(), {"rows_written": rows_written})


@job
def recount_identifiers_monthly(
    spark: SparkSession, input_path: str, output_path: str
) -> JobResult:
    """Rebuild cumulative identifier counts for each arrival month, deleting superseded loads.

    The result has one row per load; `cells_left` counts the load's rows still stored at the end.
    Only loads from this run are deleted; data left in the directory by earlier runs is retained.
    """
    table = open_cell_table(spark, output_path)
    identifiers_df = read_line_source(spark, input_path).select(
        month_start("arrived_at").alias("month"),
        F.explode_outer(identifiers("line")).alias("word"),
    )
    monthly_df = materialize(
        identifiers_df.dropna(subset=["month"]).groupBy("month", "word").count()
    )
    load_stats = {}
    for (month,) in sorted(monthly_df.select("month").distinct().collect()):
        to_date_df = monthly_df.where(
            F.col("word").isNotNull() & (F.col("month") <= month)
        )
        counts_df = to_date_df.groupBy("word").agg(F.sum("count").alias("count"))
        label = f"{month}-{uuid.uuid4().hex}"
        cells_df = to_cells(counts_df, "word", "count", COUNT_FAMILY, COUNT_QUALIFIER)
        cells_written = table.replace(cells_df, label)
        load_stats[label] = (
            month,
            cells_written,
            to_date_df.agg(F.sum("count")).first()[0] or 0,
        )
        table.log.free_replaced()
    rows = [
        (*stats, table.written_by(label).count()) for label, stats in load_stats.items()
    ]
    return JobResult(
        spark.createDataFrame(rows, MONTHLY_LOADS_SCHEMA), {"loads": len(rows)}
    )


@job
def store_identifier_mentions(
    spark: SparkSession, input_path: str, output_path: str
) -> JobResult:
    """Write a table of each identifier's mention count and first offset per file."""
    lines_df = read_line_source(spark, input_path, located=True)
    return publish_table(count_mentions_by_file(lines_df), output_path)


def _get_class_lines(lines_df: DataFrame) -> DataFrame:
    class_lines_df = lines_df.where(F.col("file_path").endswith(CLASS_SUFFIX))
    return class_lines_df.withColumn("class_name", stem("file_path", CLASS_SUFFIX))


def _get_referenced_identifiers(lines_df: DataFrame) -> DataFrame:
    """Count the identifiers in each class other than its own name, including non-class names."""
    return (
        _get_class_lines(lines_df)
        .select("class_name", F.explode(identifiers("line")).alias("used_class"))
        .where(F.col("class_name") != F.col("used_class"))
        .groupBy("class_name", "used_class")
        .agg(F.count("*").alias("mentions"))
    )
