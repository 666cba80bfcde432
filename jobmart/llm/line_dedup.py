"""Removes lines that repeat, exactly or nearly, across and within documents.

Equal lines are one line, known by a 64-bit hash.  Lines are compared by their
sets of eight-character shingles.  MinHash signatures put lines of similar sets
into common bands, the lines of a band are compared by their exact Jaccard
similarity until all of different groups have been, and linked lines form groups
by distributed union-find.  Each group keeps its first line.  All steps are built-in DataFrame functions.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.operators.graph import connected_components
from jobmart.session import scratch_path

#: UTF-16 units of a shingle; shorter lines are one shingle.
SHINGLE = 8
#: Jaccard similarity from which lines count as the same.
SIMILAR = 0.8
#: Signature: lines that reach SIMILAR share a band with a chance of 98.5 % or more, lines at half of it with one of 19 %.
BANDS, ROWS = 8, 4
#: Rounds in which the lines of a band are compared with one shared partner, at
#: most; they end once so few pairs a line are left in different groups that comparing
#: the sketches of all of them costs less than another round.
PARTNER_ROUNDS = 4
SKETCH_PAIRS = 32
#: 64-bit words of a line's sketch, a power of two.  Sketches tell lines of up to a few thousand characters apart.
SKETCH_WORDS = 32


def _masks() -> list[int]:
    """Signed 32-bit masks, one for each row of each band, that all differ in their first five bits.

    The smallest hash under a mask is the one that begins most like it.  Masks with
    the same beginning would pick the same shingle, and a band of them would join
    all lines that have this one shingle in common.
    """
    rng = random.Random(2024)
    starts = [row * BANDS + band for band in range(BANDS) for row in range(ROWS)]
    return [(start << 27 | rng.getrandbits(27)) - (1 << 31) for start in starts]


_MASKS = _masks()
#: Where the shingles of ``units``, a line in UTF-16, start.
_STARTS = f"sequence(1, greatest(octet_length(units) - {2 * SHINGLE - 1}, 1), 2)"


def _lines(docs: DataFrame) -> DataFrame:
    """``owner, text_key, at, line, line_key`` for every line with a character besides white space."""
    return (
        docs.select(_owner(), _text_key(), F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .where(F.col("line").rlike(r"\S"))
        .withColumn("line_key", F.xxhash64("line"))
    )


def _owner() -> Column:
    # Documents without id come last.
    return F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("owner")


def _text_key() -> Column:
    return F.xxhash64("text").alias("text_key")


def _shingles(lines: DataFrame) -> DataFrame:
    """``line_key`` and the 32-bit ``hash`` of every shingle of ``line``."""
    return (
        lines.select("line_key", F.encode("line", "UTF-16BE").alias("units"))
        .select("line_key", "units", F.explode(F.expr(_STARTS)).alias("start"))
        .select("line_key", F.expr(f"hash(substring(units, start, {2 * SHINGLE}))").alias("hash"))
    )


def _bands(lines: DataFrame) -> DataFrame:
    """``band, line_key`` for every band of every line's signature: the smallest hash per mask."""
    smallest = [F.min(F.col("hash").bitwiseXOR(F.lit(mask))).alias(f"m{i}") for i, mask in enumerate(_MASKS)]
    bands = F.array(*(F.xxhash64(F.lit(band), *(f"m{band * ROWS + row}" for row in range(ROWS))) for band in range(BANDS)))
    return _shingles(lines).groupBy("line_key").agg(*smallest).select(F.explode(bands).alias("band"), "line_key")


def _sketches(texts: DataFrame) -> DataFrame:
    """``line_key``, the number ``n`` of its shingles, and a sketch in which each shingle sets one bit."""
    word = F.shiftright("hash", 6).bitwiseAND(F.lit(SKETCH_WORDS - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("hash").bitwiseAND(F.lit(63)))
    words = [F.bit_or(F.when(word == i, bit).otherwise(F.lit(0).cast("long"))).alias(f"s{i}") for i in range(SKETCH_WORDS)]
    return _shingles(texts).groupBy("line_key").agg(F.count("*").alias("n"), *words)


def _may_be_similar(a: str, b: str) -> Column:
    """False only for lines whose sketches rule similarity out.

    Two sketches differ in no more bits than the lines in shingles, and a
    similarity of 0.8 leaves a ninth of both sets' shingles on one side only.
    """
    different = sum(F.bit_count(F.col(f"{a}.s{i}").bitwiseXOR(F.col(f"{b}.s{i}"))) for i in range(SKETCH_WORDS))
    return 9 * different <= F.col(f"{a}.n") + F.col(f"{b}.n")


def _pair(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared scratch folder, whose size Spark knows when it plans a join."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _similar_groups(lines: DataFrame) -> DataFrame:
    """``node, component``: lines linked by similarity, found among those with a common band.

    The lines of a band are compared with a shared partner first, another one
    each round, which joins large groups at a few comparisons per line.  Then
    all lines of a band that are still in different groups are compared.
    """
    members = _bands(lines)
    shared = members.groupBy("band").count().where("count > 1")
    members = _written(members.join(shared.select("band"), "band"), "line-bands")
    keys = _written(members.select("line_key").distinct(), "line-keys")
    texts = _written(lines.select("line_key", "line").join(keys, "line_key", "left_semi").dropDuplicates(["line_key"]), "lines")
    sketches = _written(_sketches(texts), "line-sketches")
    groups = members.sparkSession.createDataFrame([], "node long, component long")
    links = compared = None
    for turn in range(PARTNER_ROUNDS + 1):
        placed = members.select("band", "line_key").join(groups.withColumnRenamed("node", "line_key"), "line_key", "left").select(
            "band", "line_key", F.coalesce("component", "line_key").alias("line_group")
        )
        # Bands whose lines are all in one group have nothing left to compare.
        partner = F.min_by(F.struct("line_key", "line_group"), F.xxhash64("line_key", F.lit(turn)))
        open_ = placed.groupBy("band").agg(F.min("line_group").alias("low"), F.max("line_group").alias("high"), partner.alias("other")).where("low < high")
        members = placed.join(open_.select("band", "other"), "band").checkpoint()
        if members.isEmpty():
            break
        sizes = members.groupBy("band", "line_group").count().groupBy("band").agg(
            F.sum("count").alias("n"), F.sum(F.col("count") * F.col("count")).alias("within")
        )
        rows, across = sizes.agg(F.sum("n"), F.sum(F.expr("(n * n - within) div 2"))).first()
        last = turn == PARTNER_ROUNDS or (turn > 0 and across <= SKETCH_PAIRS * rows)
        pairs = _pairs_across(members, sketches) if last else _pairs_with_partner(members, sketches)
        if compared:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        pairs = pairs.checkpoint()
        compared = compared.union(pairs) if compared else pairs
        found = _links(pairs, texts).checkpoint()
        if not found.isEmpty():
            links = links.union(found) if links else found
            groups = connected_components(links).checkpoint()
        if last:
            break
    return groups


def _pairs_with_partner(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of a line and its band's partner in another group that may be similar."""
    pairs = members.where("line_group != other.line_group").select(*_pair("line_key", "other.line_key")).distinct()
    return (
        pairs.join(sketches.alias("x"), F.col("a") == F.col("x.line_key"))
        .join(sketches.alias("y"), F.col("b") == F.col("y.line_key"))
        .where(_may_be_similar("x", "y"))
        .select("a", "b")
    )


def _pairs_across(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of lines with a common band and different groups that may be similar."""
    sketched = members.select("band", "line_key", "line_group").join(sketches, "line_key").checkpoint()
    x, y = sketched.alias("x"), sketched.alias("y")
    close = (F.col("x.line_group") < F.col("y.line_group")) & _may_be_similar("x", "y")
    return x.join(y, (F.col("x.band") == F.col("y.band")) & close).select(*_pair("x.line_key", "y.line_key")).distinct()


def _links(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Candidates ``src, dst`` whose exact similarity is high enough."""
    units = F.encode("line", "UTF-16BE")
    # Exploding one value keeps Spark from working the sets out again for the filter.
    counts = F.array(F.struct(
        F.size(F.array_intersect("a_set", "b_set")).alias("both"), (F.size("a_set") + F.size("b_set")).alias("sum")
    ))
    return (
        candidates.join(texts.select(F.col("line_key").alias("a"), units.alias("a_units")), "a")
        .join(texts.select(F.col("line_key").alias("b"), units.alias("b_units")), "b")
        .select("a", "b", _shingle_set("a_units").alias("a_set"), _shingle_set("b_units").alias("b_set"))
        .select("a", "b", F.inline_outer(counts))
        .where(F.col("both") >= SIMILAR * (F.col("sum") - F.col("both")))
        .select(F.col("a").alias("src"), F.col("b").alias("dst"))
    )


def _shingle_set(units: str) -> Column:
    starts = _STARTS.replace("units", units)
    return F.expr(f"array_distinct(transform({starts}, i -> xxhash64(substring({units}, i, {2 * SHINGLE}))))")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents without repeated lines: all columns of ``docs``, with ``text`` cut.

    Of all lines that are equal or similar, directly or over others, the one in
    the document with the smallest id stays, and the first one within it.
    Lines of white space only are kept as they are.  A text whose lines all go
    becomes empty; missing texts stay missing.  Rows with the same id and text
    count as one document, and rows without an id come after all others.
    """
    lines = _lines(docs)
    groups = _similar_groups(lines).select(F.col("node").alias("line_key"), F.col("component").alias("line_group"))

    # A line's place among all lines as one number, so that the smallest is found before the shuffle.
    place = (F.col("owner").cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(10,0)") + F.col("at")).alias("place")
    placed = lines.select("owner", "text_key", "at", "line_key", place)
    # Groups are settled with one row per different line; only then does each occurrence meet its group's first place.
    repeated = (
        placed.groupBy("line_key").agg(F.min("place").alias("first"), F.count("*").alias("n"))
        .join(groups, "line_key", "left")
        .where("n > 1 or line_group is not null")
        .select("line_key", "first", F.coalesce("line_group", "line_key").alias("line_group"))
    )
    first = repeated.groupBy("line_group").agg(F.min("first").alias("group_first"))
    repeated = _written(repeated.join(first, "line_group").select("line_key", "group_first"), "repeated-lines")
    removed = _written(
        placed.join(repeated, "line_key").where("place > group_first")
        .groupBy(F.col("owner").alias("removed_owner"), F.col("text_key").alias("removed_key"))
        .agg(F.collect_set("at").alias("removed_lines")),
        "removed-lines",
    )
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains(removed["removed_lines"], at)), "\n")
    found = (removed["removed_owner"] == _owner()) & (removed["removed_key"] == _text_key())
    return docs.join(removed, found, "left").select(
        *(F.when(removed["removed_key"].isNull(), docs["text"]).otherwise(rest).alias("text") if c == "text" else docs[c] for c in docs.columns)
    )
