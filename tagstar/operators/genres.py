"""One canonical genre for every spelling and numeric code of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Genre names of the published ID3v1 list with its extensions, by their codes 0 to 191.
ID3_GENRES = [
    "Blues", "Classic Rock", "Country", "Dance", "Disco", "Funk", "Grunge", "Hip-Hop", "Jazz", "Metal",
    "New Age", "Oldies", "Other", "Pop", "R&B", "Rap", "Reggae", "Rock", "Techno", "Industrial",
    "Alternative", "Ska", "Death Metal", "Pranks", "Soundtrack", "Euro-Techno", "Ambient", "Trip-Hop", "Vocal", "Jazz+Funk",
    "Fusion", "Trance", "Classical", "Instrumental", "Acid", "House", "Game", "Sound Clip", "Gospel", "Noise",
    "AlternRock", "Bass", "Soul", "Punk", "Space", "Meditative", "Instrumental Pop", "Instrumental Rock", "Ethnic", "Gothic",
    "Darkwave", "Techno-Industrial", "Electronic", "Pop-Folk", "Eurodance", "Dream", "Southern Rock", "Comedy", "Cult", "Gangsta",
    "Top 40", "Christian Rap", "Pop/Funk", "Jungle", "Native American", "Cabaret", "New Wave", "Psychedelic", "Rave", "Showtunes",
    "Trailer", "Lo-Fi", "Tribal", "Acid Punk", "Acid Jazz", "Polka", "Retro", "Musical", "Rock & Roll", "Hard Rock",
    "Folk", "Folk-Rock", "National Folk", "Swing", "Fast Fusion", "Bebop", "Latin", "Revival", "Celtic", "Bluegrass",
    "Avantgarde", "Gothic Rock", "Progressive Rock", "Psychedelic Rock", "Symphonic Rock", "Slow Rock", "Big Band", "Chorus", "Easy Listening", "Acoustic",
    "Humour", "Speech", "Chanson", "Opera", "Chamber Music", "Sonata", "Symphony", "Booty Bass", "Primus", "Porn Groove",
    "Satire", "Slow Jam", "Club", "Tango", "Samba", "Folklore", "Ballad", "Power Ballad", "Rhythmic Soul", "Freestyle",
    "Duet", "Punk Rock", "Drum Solo", "A Cappella", "Euro-House", "Dance Hall", "Goa", "Drum & Bass", "Club-House", "Hardcore",
    "Terror", "Indie", "BritPop", "Afro-Punk", "Polsk Punk", "Beat", "Christian Gangsta Rap", "Heavy Metal", "Black Metal", "Crossover",
    "Contemporary Christian", "Christian Rock", "Merengue", "Salsa", "Thrash Metal", "Anime", "JPop", "Synthpop", "Abstract", "Art Rock",
    "Baroque", "Bhangra", "Big Beat", "Breakbeat", "Chillout", "Downtempo", "Dub", "EBM", "Eclectic", "Electro",
    "Electroclash", "Emo", "Experimental", "Garage", "Global", "IDM", "Illbient", "Industro-Goth", "Jam Band", "Krautrock",
    "Leftfield", "Lounge", "Math Rock", "New Romantic", "Nu-Breakz", "Post-Punk", "Post-Rock", "Psytrance", "Shoegaze", "Space Rock",
    "Trop Rock", "World Music", "Neoclassical", "Audiobook", "Audio Theatre", "Neue Deutsche Welle", "Podcast", "Indie Rock", "G-Funk", "Dubstep",
    "Garage Rock", "Psybient",
]

# A code alone or in parentheses, in decimal without leading zeros.
_CODE = r"\A(?:\((0|[1-9][0-9]{0,2})\)|(0|[1-9][0-9]{0,2}))\z"


def genre_canonical_forms(rows: DataFrame) -> DataFrame:
    """Every genre text with the canonical name of its genre and how often both occur.

    A listed code such as ``(17)`` or ``17`` stands for its name; texts whose names
    agree after trimming spaces and lower-casing are one genre. The canonical name
    is the spelling with the most rows, ties to the smallest text. NULL and blank
    genres are left out. Rows are counted per text before anything else is
    compared, so later steps see one row per spelling.
    """
    counts = rows.where(F.trim("genre") != F.lit("")).groupBy("genre").agg(F.count(F.lit(1)).alias("rows"))
    text = F.trim("genre")
    digits = F.concat(F.regexp_extract(text, _CODE, 1), F.regexp_extract(text, _CODE, 2))
    listed = F.get(F.array(*[F.lit(name) for name in ID3_GENRES]), digits.try_cast("int"))
    named = counts.withColumn("name", F.coalesce(listed, text)).withColumn("same", F.lower("name"))
    per_name = Window.partitionBy("same", "name")
    per_genre = Window.partitionBy("same")
    ranked = named.withColumn("name_rows", F.sum("rows").over(per_name))
    best = F.min(F.struct(-F.col("name_rows"), F.col("name").alias("name"))).over(per_genre)
    return ranked.select(
        "genre", best["name"].alias("canonical"), "rows", F.sum("rows").over(per_genre).alias("canonical_rows")
    )
