"""Removing lines that repeat, exactly or nearly, across a corpus.

DataFrame functions only. A line's signature is the MinHash of its character
shingles. All lines that share a band of the signature are compared exactly,
unless a chain of near-equal lines joins them already, and of each connected
group one occurrence stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pushlake.operators.components import components
from pushlake.session import materialize

# Bits that mark wanted hashes, 64 to a row: at most 2**20 rows of two numbers are broadcast.
MARKS = 1 << 26
# Lines of a crowded band that one task compares with as many others at a time.
BLOCK = 500
# A word, or two characters of scripts written without spaces.
WORDS = r"[\u2E80-\uD7FF\uF900-\uFAFF]{2}|[\p{L}\p{N}&&[^\u2E80-\uD7FF\uF900-\uFAFF]]+"
_SHINGLES = """array_distinct(flatten(transform(array(encode({line}, 'UTF-32')), u -> IF(octet_length(u) < 32, array(),
    transform(sequence(0, octet_length(u) div 4 - 8), i -> xxhash64(substring(u, int(4 * i + 1), 32)))))))"""


def _comparable(line: Column) -> Column:
    return F.lower(F.trim(line))


def _shingles(line: str) -> Column:
    """Hashes of the distinct runs of 8 characters in the column `line`.

    Four bytes a character make every run a slice at a known place. The outer
    lambda keeps the encoded line from being made again for each run.
    """
    return F.expr(_SHINGLES.format(line=line))


def _bands(line: str, bands: int, rows: int) -> Column:
    """A hash per band of the column `line`, among nulls.

    The range of shingle hashes is cut into `bands` parts, and a band is the
    `rows` smallest hashes of its part. Two lines have the same one with about
    the probability of their Jaccard similarity to the power of `rows`.
    """

    def part(x: str) -> str:
        return f"shiftright(shiftright({x}, 32) * {bands}, 32)"

    smallest = f"filter(s, (x, i) -> i < {rows} OR {part('x')} > {part(f'get(s, i - {rows})')})"
    return F.expr(
        f"""flatten(transform(transform(array(sort_array({{shingles}})), s -> {smallest}), f -> transform(f, (x, i) ->
            IF(i = 0 OR {part('x')} > {part('get(f, i - 1)')},
               xxhash64(filter(slice(f, i + 1, {rows}), y -> {part('y')} = {part('x')})), NULL))))""".format(
            shingles=_SHINGLES.format(line=line)
        )
    )


def _only_marked(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """`lines` without most of those whose `line_hash` is not in `wanted`, before any text is shuffled."""
    place = F.pmod("line_hash", F.lit(MARKS))
    marks = (
        wanted.select(place.alias("place"))
        .groupBy(F.expr("place div 64").alias("mark_row"))
        .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("marks"))
    )
    return (
        lines.withColumn("place", place)
        .withColumn("mark_row", F.expr("place div 64"))
        .join(F.broadcast(marks), "mark_row")
        .where("getbit(marks, int(place % 64)) = 1")
        .select(*lines.columns)
    )


def _least_shared(n: str, m: str, similarity: float) -> Column:
    """How many shingles two lines with `n` and `m` of them share at least, if they are that similar."""
    # The small number keeps a whole result from being rounded up.
    return F.greatest(F.lit(1), F.ceil(similarity / (1 + similarity) * (F.col(n) + F.col(m)) - 1e-6))


def _near_pairs(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The `line_hash, other` of `pairs` whose lines in `texts` (`line_hash, line, n`) are near-equal."""
    least = _least_shared("n", "m", similarity)
    return materialize(
        pairs.join(texts, "line_hash")
        .join(texts.toDF("other", "other_line", "m"), "other")
        .where(F.least("n", "m") >= least)
        .where(F.size(F.array_intersect(_shingles("line"), _shingles("other_line"))) >= least)
        .select("line_hash", "other")
    )


def _near_apart(banded: DataFrame, near: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """`line_hash, other` of all near-equal lines that share two bands in `banded` but no component in `near`.

    Near-equal lines share half of their bands or more, all but one in thirty
    at least two. Others that share a common phrase mostly have one in common.

    Each line goes once to every band it shares with another component, and is
    compared there. Pairs are never written down before they have proved near-equal,
    so a crowded band takes time, but hardly more disk than its lines.
    """
    placed = banded.join(near.withColumnRenamed("node", "line_hash"), "line_hash", "left").select(
        "band", F.coalesce("component", "line_hash").alias("component"), "line_hash"
    )
    mixed = (
        placed.groupBy("band")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("lines"))
        .where("low < high")
        .select("band", F.ceil(F.col("lines") / BLOCK).alias("blocks"))
    )
    apart = (
        placed.join(mixed, "band")
        .groupBy("line_hash", "component")
        .agg(F.collect_list("band").alias("bands"), F.collect_list(F.struct("band", "blocks")).alias("places"))
        .where(F.size("places") > 1)
        .join(texts, "line_hash")
    )
    # A given number of tasks is not reduced for lack of bytes: here, few bytes can mean much work.
    tasks = int(banded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Every two blocks of a band's lines meet in a cell of their own.
    cells = (
        apart.select("*", F.inline("places"))
        .withColumn("block", F.pmod("line_hash", "blocks"))
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumns({"first": F.least("block", "with"), "second": F.greatest("block", "with")})
        .select("band", "first", "second", "block", "line_hash", "component", "bands", "n", "line")
        .repartition(tasks, "band", "first", "second")
        .withColumn("shingles", _shingles("line"))
        .drop("line")
    )
    cell = ["band", "first", "second"]
    a, b = cells.alias("a"), cells.alias("b")
    common = F.array_intersect("a.bands", "b.bands")
    least = _least_shared("a.n", "b.n", similarity)
    conditions = [
        *[F.col(f"a.{c}") == F.col(f"b.{c}") for c in cell],
        F.col("a.component") < F.col("b.component"),
        (F.col("a.first") == F.col("a.second")) | (F.col("a.block") != F.col("b.block")),
        F.least("a.n", "b.n") >= least,
        # Lines that share several bands are compared in one of them.
        (F.size(common) > 1) & (F.array_min(common) == F.col("a.band")),
        F.size(F.array_intersect("a.shingles", "b.shingles")) >= least,
    ]
    return materialize(
        a.join(b.hint("merge"), conditions).select(F.col("a.line_hash"), F.col("b.line_hash").alias("other"))
    )


def near_lines(lines: DataFrame, bands: int, rows: int, similarity: float) -> DataFrame:
    """`node, component` of the hashes in `lines` (`line_hash, line`) that have a near-equal line."""
    group = Window.partitionBy("band").orderBy("line_hash")
    banded = materialize(
        lines.select("line_hash", _bands("line", bands, rows).alias("bands"))
        .distinct()
        # An inner explode would first filter by the bands, making them twice.
        .select("line_hash", F.explode_outer("bands").alias("band"))
        .where("band IS NOT NULL")
        .withColumns(
            {
                "lowest": F.first("line_hash").over(group),
                "previous": F.lag("line_hash").over(group),
                "next": F.lead("line_hash").over(group),
            }
        )
        .where("previous IS NOT NULL OR next IS NOT NULL")
        .drop("next")
    )
    wanted = materialize(banded.select("line_hash").distinct())
    # `wanted` has no repeats. A semi join would be moved before the marks and shuffle all lines.
    texts = materialize(
        _only_marked(lines, wanted)
        .join(wanted, "line_hash")
        .dropDuplicates(["line_hash"])
        .withColumn("n", F.size(_shingles("line")))
    )
    # Two partners for each line join most groups of near-equal lines. What they leave apart is compared in full.
    first = materialize(
        banded.where("previous IS NOT NULL")
        .select("line_hash", F.explode(F.array("lowest", "previous")).alias("other"))
        .distinct()
    )
    near = _near_pairs(first, texts, similarity)
    rest = _near_apart(banded.select("line_hash", "band"), components(near, "line_hash", "other"), texts, similarity)
    return components(near.union(rest), "line_hash", "other")


def repeated_lines(
    docs: DataFrame,
    min_chars: int = 40,
    bands: int = 8,
    rows: int = 3,
    similarity: float = 0.8,
    min_words: int = 3,
) -> DataFrame:
    """`doc_key, pos` of every line of `docs` but the first of its group, by document id and position.

    `doc_key` hashes id and text, so rows that repeat both are one document.
    """
    lines = docs.select(
        F.xxhash64("doc_id", "text").alias("doc_key"), "doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line")
    ).select("doc_key", "doc_id", "pos", _comparable(F.col("line")).alias("line"))
    compared = (F.length("line") >= min_chars) | (F.regexp_count("line", F.lit(WORDS)) >= min_words)
    line_hash = F.xxhash64("line")
    # Enough for a whole signature. A shorter line that changes in more than its ends is no near-equal any more.
    long_enough = compared & (F.length("line") >= bands * rows + 7)
    near = near_lines(lines.where(long_enough).select(line_hash.alias("line_hash"), "line"), bands, rows, similarity)
    places = lines.select(
        "doc_key", "pos", F.struct("doc_id", "doc_key", "pos").alias("place"), F.when(compared, line_hash).alias("node")
    )
    grouped = places.where("node IS NOT NULL").join(near, "node", "left").select(
        "place", F.coalesce("component", "node").alias("group")
    )
    firsts = grouped.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    return (
        grouped.join(firsts, "group")
        .where(F.col("place") != F.col("first"))
        .select("place.doc_key", "place.pos")
        .distinct()
    )


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 40,
    bands: int = 8,
    rows: int = 3,
    similarity: float = 0.8,
    counts: bool = False,
    min_words: int = 3,
) -> DataFrame:
    """`docs` with repeated lines taken out of `text`.

    Lines count as equal when the Jaccard similarity of their 8-character
    shingles, without outer spaces and case, reaches `similarity`, or when a
    chain of such lines joins them. The occurrence in the smallest document id,
    then the earliest position, stays. Lines with fewer than `bands` times `rows`
    shingles (24 by default, from 31 characters on) count as equal only when they
    are the same. Those of fewer than `min_words` words always stay, unless they
    have `min_chars` characters: single words and closing brackets repeat by nature.

    A null text stays null, with no lines. An empty text stays as it is, and a
    text whose lines all repeat becomes empty. Rows that repeat both id and
    text get the same result. Other columns pass through whatever their names.
    `counts` puts `lines` and `lines_removed` in their place or at the end.
    """
    repeated = (
        repeated_lines(docs, min_chars, bands, rows, similarity, min_words)
        .groupBy("doc_key")
        .agg(F.sort_array(F.collect_list("pos")).alias("__repeated"))
        .withColumnRenamed("doc_key", "__doc_key")
    )
    joined = (
        docs.withColumn("__doc_key", F.xxhash64("doc_id", "text"))
        .join(repeated, "__doc_key", "left")
        .withColumn("__parts", F.split("text", "\n"))
        .withColumn("__edges", F.concat(F.array(F.lit(-1)), "__repeated", F.array(F.size("__parts"))))
    )
    # The lines between two neighbouring removed positions stay as one slice.
    kept = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size("__edges") - 1),
            lambda i: F.slice(
                "__parts", F.get("__edges", i - 1) + 2, F.get("__edges", i) - F.get("__edges", i - 1) - 1
            ),
        )
    )
    out = joined.withColumn("text", F.when(F.col("__repeated").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
    if counts:
        out = out.withColumns(
            {
                "lines": F.greatest(F.size("__parts"), F.lit(0)),
                "lines_removed": F.greatest(F.size("__repeated"), F.lit(0)),
            }
        )
    return out.drop("__doc_key", "__repeated", "__parts", "__edges")
