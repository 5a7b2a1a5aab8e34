"""A multinomial naive Bayes classifier for document topics.

Training is a word count per topic, and scoring is a join. The model is a sparse table with one row
per observed (word, topic) pair, so it scales to any number of words and topics.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.jobs.base import JobResult, job, publish_table
from linemill.jobs.index import index_documents
from linemill.jobs.text_files import documents
from linemill.operators.blocks import Block, IndexBlocks
from linemill.operators.skew import lookup_join
from linemill.plans.materialize import materialize_as_table, materialize_with_stats
from linemill.sources import schemas
from linemill.sources.inputs import read_line_source, read_table
from linemill.sources.outputs import write_table

# Weight of the corpus distribution in each topic's word distribution (Jelinek-Mercer smoothing).
# Unlike additive smoothing, this does not favour topics with more training text.
SMOOTHING = 0.5

# Log-odds are stored as fixed-point integers in units of 1/_SCALE. This makes sums exact and
# order-independent, so identical documents always get the same topic.
_SCALE = 10_000


@dataclass(frozen=True)
class TopicClassifier:
    """A trained model with tables `topics` `(topic, prior)` and `weights` `(word, topic, evidence)`.

    `evidence` is a word's log-likelihood relative to its baseline in a topic that never uses it.
    It is always positive, and unseen (word, topic) pairs need no row.
    """

    topics: DataFrame
    weights: DataFrame

    @classmethod
    def fit(cls, labelled_index: DataFrame) -> TopicClassifier:
        """Train on flat index rows labelled with their document's `topic`."""
        topic_stats = materialize_with_stats(
            labelled_index.groupBy("topic").agg(
                F.count_distinct("doc").alias("documents"), F.sum("tf").alias("words")
            ),
            words=F.sum("words"),
        )
        word_counts = labelled_index.groupBy("word", "topic").agg(
            F.sum("tf").alias("tf")
        )
        joined = lookup_join(
            word_counts, topic_stats, ["topic"], skewed_like=labelled_index
        )
        corpus_prob = F.sum("tf").over(Window.partitionBy("word")) / F.lit(
            topic_stats.figures["words"]
        )
        lift = (1 - SMOOTHING) / SMOOTHING * F.col("tf") / F.col("words") / corpus_prob
        evidence = F.ceil(_SCALE * F.log1p(lift)).alias("evidence")
        prior = F.floor(_SCALE * F.log("documents")).alias("prior")
        return cls(
            topic_stats.frame.select("topic", prior),
            joined.select("word", "topic", evidence),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicClassifier:
        """Load a saved classifier from `path`."""
        return cls(
            read_table(spark, f"{path}/topics", "topic string, prior bigint"),
            read_table(
                spark, f"{path}/weights", "word string, topic string, evidence bigint"
            ),
        )

    def save(self, path: str) -> None:
        """Write the model's two tables under `path`, overwriting any existing ones."""
        write_table(self.weights, f"{path}/weights")
        write_table(self.topics, f"{path}/topics")

    def predict(self, index: DataFrame) -> DataFrame:
        """Return `(doc, predicted_topic)` for each document; empty if the model has no topics."""
        # Among topics that share no words with a document, only the highest prior can win.
        default_topic = self.topics.agg(
            F.max_by("topic", F.struct("prior", "topic"))
        ).first()[0]
        blocks = IndexBlocks(index)
        evidence_sums = blocks.apply(
            partial(_sum_topic_weights, default=default_topic),
            blocks.address(self.weights),
            "doc string, topic string, evidence bigint",
        )
        best_topic = F.max_by(
            "topic", F.struct(F.col("evidence") + F.col("prior"), "topic")
        )
        scored = lookup_join(evidence_sums, self.topics, ["topic"])
        return scored.groupBy("doc").agg(best_topic.alias("predicted_topic"))


@job
def train_topic_classifier(
    spark: SparkSession, input_path: str, labels_path: str, model_path: str
) -> JobResult:
    """Train a classifier on the labels that are not held out, then save and evaluate it.

    Returns `(doc, predicted_topic, known_topic)` for all documents outside the training set.
    """
    lines = read_line_source(spark, input_path)
    labels = read_table(spark, labels_path, schemas.TOPIC_LABELS_SCHEMA)
    train_labels = labels.where(~F.col("held_out")).select("doc", "topic")
    index = materialize_as_table(
        lookup_join(
            index_documents(lines),
            train_labels,
            ["doc"],
            "left",
            skewed_like=documents(lines),
        )
    )
    TopicClassifier.fit(index.where(F.col("topic").isNotNull())).save(model_path)
    test_index = index.where(F.col("topic").isNull())
    true_labels = labels.select("doc", F.col("topic").alias("known_topic"))
    evaluation = materialize_with_stats(
        TopicClassifier.load(spark, model_path)
        .predict(test_index)
        .join(true_labels, "doc", "left"),
        held_out=F.count("known_topic"),
        accuracy=F.avg(
            (F.col("predicted_topic") == F.col("known_topic")).cast("double")
        ),
    )
    return JobResult(evaluation.frame, evaluation.figures)


@job
def classify_documents(
    spark: SparkSession, input_path: str, model_path: str, output_path: str
) -> JobResult:
    """Write `(doc, predicted_topic)` for new documents, using a saved classifier."""
    index = index_documents(read_line_source(spark, input_path))
    return publish_table(
        TopicClassifier.load(spark, model_path).predict(index), output_path
    )


def _sum_topic_weights(
    block: Block, weights: pa.Table, default: str | None
) -> pa.Table:
    """Sum each document's evidence per topic it shares words with, plus a zero row for `default`."""
    word_order = np.argsort(block.slot)
    doc_freq = np.bincount(block.slot)
    row = block.row[word_order]
    tf = block.tf[word_order]
    offsets = np.cumsum(doc_freq) - doc_freq

    def build_rows(
        topic: str | None, doc_indices: np.ndarray, sums: np.ndarray
    ) -> pa.Table:
        topic_col = pa.repeat(pa.scalar(topic, weights["topic"].type), len(doc_indices))
        return pa.table(
            {"doc": block.docs.take(doc_indices), "topic": topic_col, "evidence": sums}
        )

    all_doc_indices = np.arange(len(block.docs))
    tables = [build_rows(default, all_doc_indices, np.zeros_like(all_doc_indices))]
    topics = weights.group_by("topic").aggregate(
        [("slot", "list"), ("evidence", "list")]
    )
    for topic, *lists in zip(
        topics["topic"], topics["slot_list"], topics["evidence_list"]
    ):
        slot, evidence = (list_scalar.values.to_numpy() for list_scalar in lists)
        sizes = doc_freq[slot]
        entries = np.arange(sizes.sum()) + np.repeat(
            offsets[slot] - np.cumsum(sizes) + sizes, sizes
        )
        sums = np.zeros_like(all_doc_indices)
        np.add.at(sums, row[entries], tf[entries] * np.repeat(evidence, sizes))
        doc_indices = np.flatnonzero(sums)
        tables.append(build_rows(topic.as_py(), doc_indices, sums[doc_indices]))
    return pa.concat_tables(tables)
