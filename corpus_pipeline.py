"""From raw documents to shuffled training shards.

Each stage takes the documents the one before has kept. All but the last return
the columns of ``documents``; the last adds each document's shard and slot.
Further columns are kept, whatever their names, but for ``shard`` and ``slot``, which the last stage replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.contamination import find_passages
from tableworks.llm.mixing import mix_sources
from tableworks.llm.near_duplicates import near_duplicate_groups
from tableworks.llm.shards import shuffle_into_shards
from tableworks.llm.toxicity import score_toxicity, train_toxicity, training_labels
from tableworks.session import new_run_dir
from tableworks.sources.parquet import scan_table, table_path, write_table


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` as ``text`` and ``rest``, which holds all other columns, so that no added column replaces one."""
    return docs.select("text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("rest"))


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    return packed.select(*(F.col("text" if c == "text" else f"rest.`{c}`") for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not likelier toxic than not."""
    model = train_toxicity(scan_table(spark, table_path(sf_dir, "documents")), training_labels(spark, sf_dir))
    return _unpacked(score_toxicity(_packed(docs), model).where("score < 0.5"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every group whose five-word shingles are at least 80 per cent the same: that of the smallest id.

    Ids may be null or repeated, so rows are told apart by a number that is stored with them.
    """
    folder = new_run_dir(spark, "near-duplicates")
    rows = write_table(_packed(docs).withColumn("row_id", F.monotonically_increasing_id()), f"{folder}/rows")
    groups = near_duplicate_groups(rows, folder, id_column="row_id").select("row_id", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")).alias("first")
    kept = rows.select("row_id", "rest.doc_id").join(groups, "row_id").groupBy("component_id").agg(first)
    return _unpacked(rows.join(kept.select("first.row_id"), "row_id", "left_semi"), docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = find_passages(_packed(docs), scan_table(spark, table_path(sf_dir, "benchmark")))
    return _unpacked(found.where("n_hit = 0"), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix of sources begins to take it: not at all, once or twice."""
    folder = new_run_dir(spark, "source-mix")
    mixed = mix_sources(_packed(docs), folder, id_column="rest.doc_id", source_column="rest.source")
    return _unpacked(mixed.select("text", "rest", F.explode("places")), docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in random order, in 40 shards of equal row counts."""
    return shuffle_into_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, each one's result written before the next reads it."""
    docs = scan_table(spark, table_path(sf_dir, "documents"))
    folder = new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/stage-{number}")
    return docs
