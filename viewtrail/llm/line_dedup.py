"""Removal of lines that repeat across documents, also with small edits.

Two lines are near-duplicates if their edit distance is at most
``max_edits``. A line is cut into one segment more than that; then at least
one segment of the shorter line stands unchanged in the other, moved by few
places. So each line looks up, for each possible length of the other, the
substrings that could equal its segments. Lines that share such a substring
are compared by Spark's banded edit distance, which stops beyond the limit.

All work is DataFrame expressions on distinct lines. Of each group of
near-duplicate lines, the first occurrence (smallest document, then position)
stays.

Defined cases: lines under ``min_chars`` characters are removed only if an
equal line stands before, since a few edits make another short line of them;
blank lines are layout and stay; a null text stays null; very long lines are
compared whole; rows of one doc_id but different texts are documents of their
own, rows equal in both count as one and get the same result; a null doc_id
comes before all others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.llm.key_filter import may_match, split_by_match
from viewtrail.llm.linking import group_similar, shared_buckets
from viewtrail.llm.tables import cut, drop

NOT_BLANK = r"[^\s\p{Z}]"
#: Characters of a piece. A word of a line holds several pieces this short, so
#: lines that differ in one word hardly share their rarest ones.
PIECE = 2


def not_blank(line: Column) -> Column:
    """Whether the line has a visible character. Most lines begin with one, which
    is found sooner than by the pattern."""
    return F.ascii(line).between(33, 126) | line.rlike(NOT_BLANK)


def segment_keys(line: Column, length: Column, max_edits: int) -> tuple[list[Column], list[Column]]:
    """Hashes of a line's own segments, and of the substrings that could equal a
    segment of a line that is as long or shorter. ``length`` is the line's.

    A key names the length of the shorter line, the segment's number and its
    text. Which places can hold a segment follows from how many edits fit
    before and after it.
    """
    n_segments = max_edits + 1
    own, others = [], []
    for shorter_by in range(max_edits + 1):
        short = length - shorter_by
        size = F.floor(short / n_segments).cast("int")
        for i in range(n_segments):
            start = size * i + 1
            width = size if i < max_edits else short - size * max_edits
            low = max(-i, shorter_by - (max_edits - i))
            high = min(i, shorter_by + (max_edits - i))
            for move in range(low, high + 1):
                key = F.xxhash64(short, F.lit(i), F.substring(line, start + move, width))
                (own if shorter_by == move == 0 else others).append(key)
    return own, others


def shared_segments(keys: DataFrame) -> DataFrame:
    """bucket, item and size of the segments that several lines share, from the
    ``keys`` of every line (item, own, others).

    Every shared segment is some line's own. So own segments are looked at first,
    and of the far more numerous substrings only those that meet one are kept.
    """
    index = keys.select("item", F.explode("own").alias("bucket")).repartition("bucket")
    # Hashed and not sorted: each bucket has one row here, and the other side is far larger.
    owners = index.groupBy("bucket").agg(F.min("item").alias("one"), F.max("item").alias("other")).hint("shuffle_hash")
    found = (keys.select("item", F.explode("others").alias("bucket")).join(owners, "bucket")
             .select("bucket", F.explode(F.array("item", "one")).alias("item")))
    several = index.join(owners.where("one != other").hint("shuffle_hash"), "bucket", "left_semi").select("bucket", "item")
    members = cut(found.unionByName(several).distinct())
    shared = cut(shared_buckets(members))
    drop(members)
    return shared


def odd_characters(line: Column) -> Column:
    """One bit for each of 64 classes of characters: whether the line has an odd
    number of them. An edit changes two bits at most."""
    return F.aggregate(F.split(line, ""), F.lit(0).cast("long"), lambda bits, c: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.ascii(c), F.lit(64)))))


def sharing_rare_pieces(lines: DataFrame, max_edits: int, width: int) -> DataFrame:
    """Pairs (a, b) of ``lines`` (item, line, own, outside) that may be
    near-duplicates and of which one is outside.

    Lines with a common segment can be many and differ elsewhere, like copies
    of one sentence with another word each. So a line is cut into pieces of
    ``width`` characters, and its rarest ones decide, one more than edits are
    allowed: one of them stands in every near-duplicate, moved by at most
    ``max_edits`` places. Pairs whose characters differ too much are left out.
    """
    # Computed below the generator, once a line and not once a piece.
    lines = lines.withColumns({"length": F.char_length("line"), "odd": odd_characters(F.col("line"))})
    about = ["item", "own", "outside", "length", "odd"]
    # One pass over the line; a substring by place would start at its beginning each time.
    pieces = F.regexp_extract_all("line", F.lit(f"(?s)(?=(.{{{width}}}))."), F.lit(1))
    index = cut(lines.select(*about, F.posexplode(pieces).alias("at", "piece")))
    uses = index.groupBy("piece", "at").agg(F.count("*").alias("uses"))
    rarest = Window.partitionBy("item").orderBy("uses", "at")
    chosen = (index.where(F.col("outside") & (F.col("at") % width == 0)).join(uses, ["piece", "at"])
              .withColumn("n", F.row_number().over(rarest)).where(F.col("n") <= max_edits + 1))
    moves = F.array(*map(F.lit, range(-max_edits, max_edits + 1)))
    probes = (chosen.select(F.col("item").alias("x"), F.col("own").alias("x_own"), F.col("length").alias("x_length"), F.col("odd").alias("x_odd"),
                            "piece", "at", F.explode(moves).alias("move"))
              .withColumn("at", F.col("at") + F.col("move")).drop("move"))
    return (index.join(probes, ["piece", "at"])
            .where((F.col("own") != F.col("x_own")) & (F.abs(F.col("length") - F.col("x_length")) <= max_edits)
                   & (F.bit_count(F.col("odd").bitwiseXOR(F.col("x_odd"))) <= 2 * max_edits)
                   & (~F.col("outside") | (F.col("item") < F.col("x"))))
            .select(F.least("item", "x").alias("a"), F.greatest("item", "x").alias("b")).distinct())


def repeated_lines(lines: DataFrame, keys: DataFrame, max_edits: int, width: int) -> DataFrame:
    """Groups of near-duplicates among ``lines`` (item, line), of which each has
    its ``keys`` once: item, group. Lines that share no segment with another are
    left out. ``max_edits + 1`` pieces of ``width`` characters fit into every line."""
    members = shared_segments(keys)
    items = members.select("item").distinct()
    texts = cut(may_match(lines, items, "item").join(items, "item", "left_semi").dropDuplicates(["item"]))

    def close(pairs: DataFrame) -> DataFrame:
        return (pairs.join(texts.select(F.col("item").alias("a"), F.col("line").alias("line_a")), "a")
                .join(texts.select(F.col("item").alias("b"), F.col("line").alias("line_b")), "b")
                .where(F.levenshtein("line_a", "line_b", max_edits) >= 0))

    def candidates(unsure: DataFrame, _: DataFrame) -> DataFrame:
        items = unsure.groupBy("item", "own").agg(F.max("outside").alias("outside"))
        return sharing_rare_pieces(items.join(texts, "item"), max_edits, width)

    groups = group_similar(members, close, candidates)
    drop(members, texts)
    return groups


def remove_repeated_lines(df: DataFrame, max_edits: int = 2, min_chars: int = 30,
                          keep: Sequence[str] = ()) -> DataFrame:
    """Every document without lines that an earlier place has already.

    Returns doc_id, n_lines, n_removed, text (the other lines) and the columns
    of ``df`` named in ``keep``.
    """
    docs = df.select("doc_id", "text", *keep, F.xxhash64("doc_id", "text").alias("row"))
    shortest = max(min_chars, max_edits + 1)
    placed = (docs.select("doc_id", "row", F.posexplode(F.split("text", "\n")).alias("at", "line"))
              .where(not_blank(F.col("line"))).withColumn("item", F.xxhash64("line")))
    placed_long = placed.where(F.char_length("line") >= shortest)
    long = F.col("length") >= shortest
    own, others = segment_keys(F.col("line"), F.col("length"), max_edits)
    names = [f"key{i}" for i in range(len(own) + len(others))]
    # Keys come out of a generator: as a part of the aggregate they aren't compiled.
    # They stay single numbers until then, since lines with arrays would have to be sorted.
    keyed = (placed.select("item", "line", F.char_length("line").alias("length"))
             .select("item", F.inline(F.array(F.struct(*(F.when(long, key).alias(name) for key, name in zip(own + others, names)))))))
    merged = keyed.groupBy("item").agg(F.count("*").alias("uses"), *(F.max(name).alias(name) for name in names))
    has_keys = F.col(names[0]).isNotNull()
    lines = cut(merged.select("item", "uses", F.when(has_keys, F.array(*names[:len(own)])).alias("own"),
                              F.when(has_keys, F.array(*names[len(own):])).alias("others")))
    groups = repeated_lines(placed_long.select("item", "line"), lines, max_edits, min(PIECE, shortest // (max_edits + 1)))
    repeated = lines.where("uses > 1").select("item", "uses")
    shared = (repeated.join(groups, "item", "full")
              .select("item", F.coalesce("group", "item").alias("group"), F.coalesce("uses", F.lit(1)).alias("uses")))
    several = shared.groupBy("group").agg(F.sum("uses").alias("places")).where("places > 1")
    shared = cut(shared.join(several, "group", "left_semi").select("item", "group"))
    found = cut(may_match(placed.select("doc_id", "row", "at", "item"), shared, "item").join(shared, "item"))
    first = found.groupBy("group").agg(F.min(F.struct("doc_id", "row", "at")).alias("first"))
    gone = cut(found.join(first, "group").where(~F.struct("doc_id", "row", "at").eqNullSafe(F.col("first")))
               .groupBy("row").agg(F.collect_set("at").alias("gone")))
    drop(lines, groups, shared, found)
    whole, changed = split_by_match(docs, gone, "row")
    docs = whole.withColumn("gone", F.lit(None).cast("array<int>")).unionByName(changed.join(gone.hint("shuffle_hash"), "row", "left"))
    parts = F.split("text", "\n")
    left = F.filter(parts, lambda line, at: ~F.array_contains("gone", at))
    # Counted by their ends, which needs no line apart.
    ends = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    return (docs.select("doc_id", F.coalesce(ends + 1, F.lit(0)).cast("long").alias("n_lines"),
                    F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_removed"),
                    F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
                    *keep))
