"""Shared building blocks of the jobs: corpus, filtered documents and fitted featurisers."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarix.operators import corpus as corpus_ops
from polarix.operators import features as fx
from polarix.sources import lines as src

COUNTS = "counts"
TFIDF = "tfidf"


@contextmanager
def persisted(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Keep ``df`` cached while the block runs several jobs over it, then release it."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


# Documents per partition of the cached feature vectors.  Iterative fits run one
# job per optimiser step, so tiny partitions cost more in task overhead than
# they gain in parallelism; sparse vectors of this many reviews stay well under
# the memory of one task.
DOCS_PER_PARTITION = 200_000


def sized(df: DataFrame, rows: int, per_partition: int = DOCS_PER_PARTITION) -> DataFrame:
    """Merge partitions (without a shuffle) so each holds about ``per_partition`` rows."""
    wanted = max(1, -(-rows // per_partition))
    return df.coalesce(wanted) if wanted < df.rdd.getNumPartitions() else df


LEAST_SPREAD = 8


def spread(df: DataFrame, rows: int, per_partition: int = DOCS_PER_PARTITION) -> DataFrame:
    """A layout for tree growing that follows from the documents alone.

    Trees are sampled by partition and place, so the number of partitions, the partition of each document and its
    place in it must not depend on the input's layout or the number of cores.
    """
    return df.repartition(max(-(-rows // per_partition), LEAST_SPREAD), "doc_id").sortWithinPartitions("doc_id")


def labelled_lines(spark: SparkSession, folder: str, splits=(src.TRAIN, src.TEST)) -> DataFrame:
    readers = {src.TRAIN: src.read_train, src.TEST: src.read_test}
    frames = [readers[s](spark, folder) for s in splits]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def corpus(spark: SparkSession, folder: str, mode: str = corpus_ops.CSV, splits=(src.TRAIN, src.TEST)) -> DataFrame:
    """The labelled corpus as a lazy plan (doc_id, split, label, text, product)."""
    return corpus_ops.prepare_corpus(labelled_lines(spark, folder, splits), mode)


def documents(spark: SparkSession, folder: str, mode: str = corpus_ops.CSV, splits=(src.TRAIN, src.TEST)) -> DataFrame:
    """Corpus rows with their filtered words."""
    return fx.add_filtered(corpus(spark, folder, mode, splits))


def only(docs: DataFrame, split: str) -> DataFrame:
    return docs.where(F.col("split") == F.lit(split))


class Featurizer:
    """One feature kind fitted on train documents and applied to any documents.

    ``transform`` adds a ``features`` vector column; ``width`` is the vector
    width (vocabulary size or bucket count) and ``names`` the vocabulary terms
    when there is a vocabulary.
    """

    def __init__(self, kind: str, train_docs: DataFrame):
        self.kind = kind
        self.spark = train_docs.sparkSession
        if kind == COUNTS:
            self.vocabulary = fx.fit_vocabulary(fx.term_stats(train_docs))
            self._model = self.vocabulary.model("filtered", "features")
            self.width = len(self.vocabulary.terms)
            self.names = self.vocabulary.terms
        elif kind == TFIDF:
            self.vocabulary = None
            self._hashing = fx.hashing_model(fx.NUM_BUCKETS, "filtered", "raw")
            self.idf = fx.fit_idf(self._hashing.transform(train_docs), fx.MIN_DF, "raw", "features")
            self.width = fx.NUM_BUCKETS
            self.names = None
        else:
            raise ValueError(f"unknown feature kind {kind!r}")

    def transform(self, docs: DataFrame) -> DataFrame:
        if self.kind == COUNTS:
            return self._model.transform(docs)
        return self.idf.transform(self._hashing.transform(docs)).drop("raw")

    @property
    def index_name(self) -> str:
        return "term_index" if self.kind == COUNTS else "bucket"
