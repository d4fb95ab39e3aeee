"""Bounded samples of labelled texts to fit classifiers on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


SPARE = 2  # documents considered for each one that is wanted


def fold(id_column: str, folds: int) -> Column:
    """A stable fold from 0 to ``folds - 1`` for every id."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, per_label: int, most_bytes: int = 64 << 10, id_column: str = "doc_id"
) -> pd.DataFrame:
    """``(text, label)`` of up to ``per_label`` documents of every label in ``labels (id, label)``.

    The documents are chosen by a hash of their ids among those with a text. A label's count says how low
    a hash must be, so only about twice the wanted number is ever ranked. If more than half of a
    label's documents have no text, fewer may come. Rows without a label are left out; of rows that share an
    id comes one. Of a text longer than ``most_bytes`` comes its beginning, which is no longer.
    """
    texts = docs.select(id_column, "text").where("text is not null")
    order = F.xxhash64(id_column)
    labelled = labels.where(f"label is not null and {id_column} is not null").select(id_column, "label").distinct()
    counts = labelled.groupBy("label").agg(F.count("*").alias("documents"))  # a row per class
    low = order / 2.0**64 + 0.5 <= SPARE * per_label / F.col("documents")
    likely = labelled.join(F.broadcast(counts), "label").where(low).select(id_column, "label")
    rank = F.row_number().over(Window.partitionBy("label").orderBy(order, id_column))
    chosen = texts.select(id_column).join(F.broadcast(likely), id_column).distinct().withColumn("rank", rank)
    chosen = chosen.where(F.col("rank") <= per_label).select(id_column, "label")
    beginning = F.substring("text", 1, most_bytes // 4)  # a character has up to four bytes
    bounded = F.when(F.octet_length("text") <= most_bytes, F.col("text")).otherwise(beginning)
    found = texts.join(F.broadcast(chosen), id_column).groupBy(id_column, "label").agg(F.min(bounded).alias("text"))
    sample = found.toPandas()
    return sample.sort_values([id_column, "text"]).sample(frac=1, random_state=0)[["text", "label"]]
