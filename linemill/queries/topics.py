"""Queries for document classification, clustering and topic modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.models.classifier import train_topic_classifier
from linemill.models.clusters import cluster_documents
from linemill.models.themes import model_themes
from linemill.plans.workspace import new_scratch_path
from linemill.sources.inputs import load_table, table_path


def document_topic_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a classifier and predict the topic of every document outside the training set."""
    text_path = table_path(sf_dir, "text_lines")
    labels_path = table_path(sf_dir, "topic_labels")
    return train_topic_classifier(
        spark, text_path, labels_path, new_scratch_path(spark, "classifier")
    ).rows


def document_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to one of eight clusters and join its manual label for comparison."""
    output_path = new_scratch_path(spark, "clusters")
    assignments = cluster_documents(
        spark, table_path(sf_dir, "text_lines"), output_path
    ).rows
    labels = load_table(spark, sf_dir, "topic_labels")
    known_topics = labels.select("doc", F.col("topic").alias("known_topic"))
    return assignments.join(known_topics, "doc", "left")


def corpus_topic_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's distribution over eight topics, with each topic's top terms."""
    return model_themes(
        spark, table_path(sf_dir, "text_lines"), new_scratch_path(spark, "themes")
    ).rows
