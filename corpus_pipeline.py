"""From raw documents to a shuffled, mixed training corpus, one written stage at a time."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import decontamination, mixing, near_duplicates, quality, sharding
from mercato.llm.ordering import discard, stored_folders
from mercato.session import work_folder
from mercato.sources.tables import read_table

ROW = "_document"
#: Folders of intermediate results of the last stage.
_used: list[str] = []


def stage(step: Callable) -> Callable:
    """A step that begins by deleting the intermediate results of the one before it, whose own result is written by then."""
    @wraps(step)
    def begun(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        discard(spark, _used)
        with stored_folders(_used):
            return step(spark, docs, sf_dir)

    return begun


def _packed(docs: DataFrame) -> Column:
    """A whole document as one column, so that columns of any name pass through a stage unchanged."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(ROW)


@stage
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    judged = quality.with_quality(docs, read_table(spark, sf_dir, "labels"), "_score")
    return judged.where(F.col("_score") >= quality.REJECTED).drop("_score")


@stage
def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of copies and near copies."""
    return near_duplicates.one_of_each(docs)


@stage
def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    leaks = decontamination.with_leaks(docs.select("text", _packed(docs)), read_table(spark, sf_dir, "benchmark"))
    return leaks.where(F.size("leaks") == 0).select(f"{ROW}.*")


@stage
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that each source comes near its share of the words."""
    sized = docs.select("source", mixing.word_count(F.col("text")).alias("size"), _packed(docs))
    taken = mixing.mixed(sized).withColumn("_copy", F.explode(F.expr("array_repeat(0, cast(copies as int))")))
    return taken.select(f"{ROW}.*")


@stage
def shuffle(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Gives every document its shard and its slot in the shuffled corpus."""
    return sharding.shuffled_shards(docs, sharding.SHARDS)


STAGES = [("quality", keep_good), ("near_duplicates", keep_one_of_each), ("decontamination", keep_clean),
          ("mixing", mix), ("sharding", shuffle)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; each is written to the shared work folder and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        kept, folder = step(spark, docs, sf_dir), work_folder(spark, name)
        kept.write.parquet(folder)
        docs = spark.read.schema(kept.schema).parquet(folder)
    discard(spark, _used)
    return docs
