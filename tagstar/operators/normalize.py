"""Normalisation of the flat catalogue into a star: artist, album and genre
dimensions keyed by MD5 hashes, and a track fact that carries the keys.

An album's identity is (artist, album), since artists share album names, so its
key hashes both with a separator. The fact is built by computing the keys in a
projection: the dimensions come from the same rows, so every non-NULL key has
exactly one dimension row and a join would only add shuffles. The join-based
encoders are kept for dimensions that come from elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstar.functions.columns import KEY_SEPARATOR, blank, surrogate_key

# Key columns and the label columns each one hashes.
KEY_PARTS = {
    "artist_id": ["artist"],
    "album_id": ["artist", "album"],
    "genre_id": ["genre"],
}
# Dimension name -> (key column, label column).
DIMENSIONS = {
    "artists": ("artist_id", "artist"),
    "albums": ("album_id", "album"),
    "genres": ("genre_id", "genre"),
}


def _blank_as_null(c: str, blank_as_null: bool) -> Column:
    return F.when(~blank(c), F.col(c)) if blank_as_null else F.col(c)


def key_columns(sep: str = KEY_SEPARATOR, blank_as_null: bool = False) -> dict[str, Column]:
    """Expressions for artist_id, album_id and genre_id over flat columns.

    ``blank_as_null`` treats text that is empty after trimming spaces as absent.
    """
    return {
        key: surrogate_key(*[_blank_as_null(p, blank_as_null) for p in parts], sep=sep)
        for key, parts in KEY_PARTS.items()
    }


def with_keys(df: DataFrame, sep: str = KEY_SEPARATOR, blank_as_null: bool = False) -> DataFrame:
    """Add the three hashed keys to flat rows."""
    return df.withColumns(key_columns(sep, blank_as_null))


def surrogate_keys(df: DataFrame, sep: str = KEY_SEPARATOR) -> DataFrame:
    """One row per catalogue row: filename and its three keys."""
    keys = key_columns(sep)
    return df.select("filename", keys["artist_id"].alias("artist_id"), keys["album_id"].alias("album_id"),
                     keys["genre_id"].alias("genre_id"))


def blank_key_flags(df: DataFrame) -> DataFrame:
    """Flag rows whose key text is empty after trimming spaces; NULL is not blank."""
    return df.select(
        "filename",
        blank("artist").alias("blank_artist"),
        (blank("artist") | blank("album")).alias("blank_album"),
        blank("genre").alias("blank_genre"),
    )


def build_dimension(
    df: DataFrame,
    label: str,
    key_parts: list[str] | None = None,
    key_name: str | None = None,
    sep: str = KEY_SEPARATOR,
    blank_as_null: bool = False,
) -> DataFrame:
    """Distinct (key, label) for rows whose key is not NULL.

    The key hashes ``key_parts`` (default: the label alone), so a row with any
    NULL part gives no dimension row. The distinct runs as a partial
    aggregation before the shuffle, so a hot label costs one row per task.
    """
    parts = key_parts or [label]
    key_name = key_name or f"{label}_id"
    key = surrogate_key(*[_blank_as_null(p, blank_as_null) for p in parts], sep=sep)
    return df.select(key.alias(key_name), F.col(label)).where(F.col(key_name).isNotNull()).distinct()


def artist_dimension(df: DataFrame) -> DataFrame:
    return build_dimension(df, "artist")


def album_dimension(df: DataFrame, sep: str = KEY_SEPARATOR) -> DataFrame:
    return build_dimension(df, "album", ["artist", "album"], sep=sep)


def genre_dimension(df: DataFrame) -> DataFrame:
    return build_dimension(df, "genre")


def build_fact(df: DataFrame, sep: str = KEY_SEPARATOR, blank_as_null: bool = False) -> DataFrame:
    """Track fact: flat rows with album, artist and genre replaced by their keys.

    One projection, no join; row count is kept. An album without an artist has a
    NULL album key.
    """
    keys = key_columns(sep, blank_as_null)
    return df.select(
        "title", "track", "year", "length", "filename",
        keys["album_id"].alias("album_id"),
        keys["artist_id"].alias("artist_id"),
        keys["genre_id"].alias("genre_id"),
    )


def normalize_catalog(df: DataFrame, sep: str = KEY_SEPARATOR, blank_as_null: bool = False) -> dict[str, DataFrame]:
    """The star: ``artists``, ``albums``, ``genres`` and the ``tracks`` fact."""
    return {
        "artists": build_dimension(df, "artist", sep=sep, blank_as_null=blank_as_null),
        "albums": build_dimension(df, "album", ["artist", "album"], sep=sep, blank_as_null=blank_as_null),
        "genres": build_dimension(df, "genre", sep=sep, blank_as_null=blank_as_null),
        "tracks": build_fact(df, sep=sep, blank_as_null=blank_as_null),
    }


def encode_by_hash(
    df: DataFrame,
    label: str,
    dim: DataFrame,
    hash_parts: list[str] | None = None,
    key_name: str | None = None,
    sep: str = KEY_SEPARATOR,
) -> DataFrame:
    """Replace ``label`` by the dimension key whose value equals the hash of the row's parts.

    A left equi-join on the hash: a row without a match (or with a NULL part)
    gets a NULL key, and row count is kept because dimension keys are unique.
    Catalyst picks the join strategy; adaptive execution broadcasts the
    dimension only when its measured size allows and splits skewed keys otherwise.
    """
    parts = hash_parts or [label]
    key_name = key_name or f"{label}_id"
    hashed = df.withColumn("__hash", surrogate_key(*parts, sep=sep))
    keys = dim.select(F.col(key_name).alias("__key"))
    joined = hashed.join(keys, hashed["__hash"] == keys["__key"], "left")
    return joined.withColumn(key_name, F.col("__key")).drop(label, "__hash", "__key")


def encode_by_value(df: DataFrame, label: str, dim: DataFrame, key_name: str | None = None) -> DataFrame:
    """Replace ``label`` by the key of every dimension row with an equal label text.

    A left equi-join on the text; repeated labels in the dimension would repeat
    rows, which distinct dimensions rule out.
    """
    key_name = key_name or f"{label}_id"
    right = dim.select(F.col(key_name).alias("__key"), F.col(label).alias("__label"))
    joined = df.join(right, df[label] == right["__label"], "left")
    return joined.withColumn(key_name, F.col("__key")).drop(label, "__label", "__key")


def denormalize(df: DataFrame, dim: DataFrame) -> DataFrame:
    """Replace a key by its label through a left join with the dimension.

    The key is the dimension's first column ending in ``_id``; its label is the
    dimension's other column. No match gives a NULL label; row count is kept.
    """
    key_name = next(c for c in dim.columns if c.endswith("_id"))
    label = next(c for c in dim.columns if c != key_name)
    right = dim.select(F.col(key_name).alias("__key"), F.col(label))
    joined = df.join(right, df[key_name] == right["__key"], "left")
    return joined.drop(key_name, "__key")


def flatten_star(star: dict[str, DataFrame]) -> DataFrame:
    """Restore album, artist and genre labels on every fact row from the three dimensions."""
    flat = star["tracks"]
    for name in ("albums", "artists", "genres"):
        flat = denormalize(flat, star[name])
    return flat.select("title", "track", "year", "length", "filename", "album", "artist", "genre")


def restore_labels(df: DataFrame) -> DataFrame:
    """Labels as a round trip through the star gives them, without joins.

    Keys are hashes of the labels, so restoring a label is the label itself,
    except that an album whose artist is NULL has no key and loses its name.
    """
    return df.withColumn("album", F.when(F.col("artist").isNotNull(), F.col("album")))
