"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, folder of the input tables) and returns the
documents it keeps, with their columns; the last adds token ids in place of
the texts.  :func:`run` writes each stage's result and reads it again, so a
lost executor costs one stage at most.  Rows with a null id or text pass the
near-duplicate, passage and benchmark stages unchanged.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.llm import decontamination, language_id, ngram_join, sentencepiece_codec, substring_dedup
from leadforge.llm.queries import tokenizer_model
from leadforge.llm.steps import prepare_steps
from leadforge.sources.io import run_folder, write_table


def known_language(spark: SparkSession, docs: DataFrame, root: str, wanted: Collection[str] | None = None) -> DataFrame:
    """Documents whose text is in one of the ``wanted`` languages; by default, in any that the labelled ones teach.

    Texts without a letter go.  A null ``lang`` becomes the predicted one.
    Where no document is labelled, all texts with a letter stay.
    """
    prepare_steps(spark)
    net = language_id.train(docs)
    if not net.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}          # free of clashes with the two new columns
    found = language_id.identify(docs.toDF(*names.values()), net, text_col=names["text"])
    found = found.where(F.col("lang_pred").isin(list(net.languages if wanted is None else wanted)))
    return found.select(*[F.coalesce(n, "lang_pred").alias(c) if c == "lang" else F.col(n).alias(c) for c, n in names.items()])


def one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row, that with the smallest id, of each group alike by 0.8 on 5-word shingles.

    Rows are told apart by id and text, so a repeated id loses no text; of
    rows equal in both, one stays.
    """
    prepare_steps(spark)
    row = "_row"
    while row in docs.columns:
        row += "_"
    docs_by_row = docs.withColumn(row, F.when(F.col("doc_id").isNotNull() & F.col("text").isNotNull(), F.xxhash64("doc_id", "text")))
    keyed = docs_by_row.where(F.col(row).isNotNull())
    links = (ngram_join.linked_documents(keyed, id_col=row, k=5, num=4, den=5).where("n_shingles > 0")
             .groupBy(F.col(row), "component_id").agg(F.count("*").alias("times")).checkpoint())
    others = links.where(F.col(row) != F.col("component_id")).select(row, "component_id")
    members = others.union(others.select("component_id", "component_id").distinct()).checkpoint()
    members = keyed.select(row, "doc_id").join(_small(members), row).distinct().checkpoint()
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", row)).alias("first"))
    gone = (members.join(first, "component_id").where(F.struct("doc_id", row) != F.col("first"))
            .select(row, "doc_id").checkpoint())
    left = docs_by_row.join(_small(gone), [row, "doc_id"], "left_anti")
    repeated = links.where("times > 1").select(row).checkpoint()
    if not repeated.isEmpty():
        once = left.join(_small(repeated), row, "left_semi").dropDuplicates(["doc_id", "text"])
        left = left.join(_small(repeated), row, "left_anti").unionByName(once)
    return left.select(docs.columns)


def _small(rows: DataFrame) -> DataFrame:
    """A written table of two numbers a row, to be broadcast if it has at most 1,000,000 rows (16 MB)."""
    return F.broadcast(rows) if rows.count() <= 1_000_000 else rows


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, passages that several share left in one of them."""
    return substring_dedup.without_repeats(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    prepare_steps(spark)
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet")).select(docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document."""
    return sentencepiece_codec.encoded(docs, tokenizer_model())


STAGES = [
    ("language", known_language),
    ("similar documents", one_of_similar),
    ("repeated passages", without_repeated_passages),
    ("benchmarks", without_benchmarks),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs, out = spark.read.parquet(f"{root}/documents.parquet"), run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, root), f"{out}/{k}")
    return docs
