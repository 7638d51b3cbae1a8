"""Suggest a genre for files whose genre tag is missing or blank.

The model is a back-off of majority labels learned from the tagged rows with
group-by counts: the most common genre text of the same (artist, album), else
of the same folder (the path without its file name), else of the same artist,
else of the whole catalogue. Each level is one aggregation to one row per key,
and predictions are equi-joins of the untagged rows with those tables, so
training and scoring both scale with the data. Ties break by genre text.
Tags are not changed; predictions sit beside the catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstar.functions.columns import blank
from tagstar.session import materialize


def folder(path: str | Column) -> Column:
    """The path without its last segment."""
    col = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(col, "^(.*)/[^/]*$", 1)


# Back-off levels: name and key expressions; a key with a NULL part is skipped.
def _levels() -> list[tuple[str, list[Column]]]:
    return [
        ("album", [F.col("artist"), F.col("album")]),
        ("folder", [folder("filename")]),
        ("artist", [F.col("artist")]),
    ]


def is_labelled() -> Column:
    """A row is labelled when its genre is non-empty after trimming spaces."""
    return F.col("genre").isNotNull() & ~blank("genre")


def _majority(train: DataFrame, keys: list[Column], name: str) -> DataFrame:
    key_names = [f"{name}_k{i}" for i in range(len(keys))]
    keyed = train.select(*[k.alias(n) for k, n in zip(keys, key_names)], "genre")
    for n in key_names:
        keyed = keyed.where(F.col(n).isNotNull())
    counts = keyed.groupBy(*key_names, "genre").agg(F.count(F.lit(1)).alias("n"))
    best = F.row_number().over(Window.partitionBy(*key_names).orderBy(F.desc("n"), F.asc("genre")))
    return counts.withColumn("r", best).where(F.col("r") == 1).select(*key_names, F.col("genre").alias(f"{name}_genre"))


def train_and_predict(train: DataFrame, targets: DataFrame) -> DataFrame:
    """Predicted genre for every row of ``targets``, learned from the labelled rows of ``train``.

    Returns ``targets`` columns plus ``predicted_genre``, always a label seen in
    training.
    """
    overall = (
        train.groupBy("genre").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("genre")).limit(1).first()
    )
    fallback = F.lit(overall["genre"] if overall else None).cast("string")
    scored = targets
    choices = []
    for name, keys in _levels():
        # Written first, so that the join reads both sides from shuffles and Spark can split a frequent key.
        table = materialize(_majority(train, keys, name), f"genre_by_{name}")
        key_names = [f"{name}_k{i}" for i in range(len(keys))]
        scored = scored.withColumns({n: k for n, k in zip(key_names, keys)})
        scored = scored.join(table, key_names, "left").drop(*key_names)
        choices.append(F.col(f"{name}_genre"))
    out = scored.withColumn("predicted_genre", F.coalesce(*choices, fallback))
    return out.drop(*[f"{name}_genre" for name, _ in _levels()])


def predict_missing_genre(rows: DataFrame) -> DataFrame:
    """filename and predicted_genre for every row whose genre is missing or blank."""
    train = rows.where(is_labelled())
    targets = rows.where(~is_labelled())
    return train_and_predict(train, targets).select("filename", "predicted_genre")


def holdout_accuracy(rows: DataFrame) -> DataFrame:
    """Accuracy on labelled rows whose MD5 of filename ends in '0', hidden from training.

    One row: held_out, correct and accuracy.
    """
    labelled = rows.where(is_labelled())
    hidden = F.md5(F.col("filename")).endswith("0")
    train = labelled.where(~hidden)
    test = labelled.where(hidden)
    scored = train_and_predict(train, test)
    return scored.agg(
        F.count(F.lit(1)).alias("held_out"),
        F.count_if(F.col("predicted_genre") == F.col("genre")).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("held_out"))
