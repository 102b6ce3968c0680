"""SimHash fingerprints of documents and the search for near ones, in DataFrame operations only.

Every pair of neighbouring words votes with the bits of its hash, for a set bit and against a clear
one, weighted by the length of its words. The signs of the sums are the fingerprint: 128 bits, kept
as two longs and shown as 32 hex digits. Texts that share most of their pairs agree in most bits;
unrelated texts agree in about half of them.

Votes are summed two bits at a time: a hash shifted by `s` and masked leaves bit `s` in the lower half
of a number and bit `s + 32` in the upper half, so 64 sums give all 128 bits.

Defined results: null counts as an empty text, and all empty texts share a fingerprint. Rows without
an id sort first. Rows equal in id and text are counted as often as they occur; rows that share only
the id follow each other in the order of their texts.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubframe.llm.tables import id_and_text, read_table

BITS = 128
# Texts that share three quarters of their 5-word passages differ in 5 to 27 bits (median 12, over 721
# pairs of 10,000 documents), unrelated ones in about half of all.
RADIUS = 27
# Bits of the blocks that fingerprints are looked up by: four from each half, and one of what both leave.
_BLOCK_BITS = (14,) * 8 + (16,)
_TWO_BITS = (1 << 32) | 1
_HASHES = ("h0", "h1")
_FIRST = -(1 << 63)


def _vote_sums() -> list[Column]:
    return [
        F.sum(F.shiftrightunsigned(h, s).bitwiseAND(F.lit(_TWO_BITS)) * F.col("weight")).alias(f"{h}_{s}") for h in _HASHES for s in range(32)
    ]


def _signs(h: str) -> Column:
    """A long with the bits whose weight is more than half of all."""
    bits = F.lit(0).cast("long")
    for s in range(32):
        halves = ((F.col(f"{h}_{s}").bitwiseAND(F.lit((1 << 32) - 1)), s), (F.shiftrightunsigned(f"{h}_{s}", 32), s + 32))
        for votes, place in halves:
            bits = bits.bitwiseOR(F.shiftleft((votes * 2 > F.col("weight")).cast("long"), place))
    return bits


def simhash(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text column by `bits0` and `bits1`, grouping by all other columns."""
    keys = [c for c in texts.columns if c != text_col]
    words = texts.select(*keys, F.split(F.coalesce(text_col, F.lit("")), r"[\x20\x09-\x0D]+").alias("words"))
    # The last word is paired with nothing, so a text of one word has a vote too.
    pairs = words.select(*keys, F.inline(F.arrays_zip(F.col("words").alias("a"), F.slice("words", F.lit(2), F.size("words")).alias("b"))))
    weight = F.length("a") + F.coalesce(F.length("b"), F.lit(0)) + 1
    votes = pairs.select(*keys, weight.cast("long").alias("weight"), *(F.xxhash64(F.lit(h), "a", "b").alias(h) for h in _HASHES))
    return votes.groupBy(*keys).agg(F.sum("weight").alias("weight"), *_vote_sums()).select(*keys, _signs("h0").alias("bits0"), _signs("h1").alias("bits1"))


def as_hex(bits0: str | Column, bits1: str | Column) -> Column:
    return F.lower(F.concat(F.lpad(F.hex(bits0), 16, "0"), F.lpad(F.hex(bits1), 16, "0")))


def distance(a0, a1, b0, b1) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(F.col(a0).bitwiseXOR(F.col(b0))) + F.bit_count(F.col(a1).bitwiseXOR(F.col(b1)))


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add `next_key` and `next_text` of the next row by `(key, text)`; the first row follows the last.

    Rows are cut into ranges of keys at keys that occur; the row at a cut also goes to the range before
    it, so every range finds its last row's neighbour without another task. `range` and `place`, the row's
    number in it, tell rows apart that are equal in all else.
    """
    ranges = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.min("key"), F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()
    first, cuts = cuts[0], sorted(set(cuts[1] or []) - {cuts[0]})
    home = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= F.col("key"))) if cuts else F.lit(0)
    at_cut = F.col("key").isin(cuts) if cuts else F.lit(False)
    places = F.array(
        F.struct(home.alias("range"), F.lit(0).alias("guest")),
        F.when(at_cut, F.struct((home - 1).alias("range"), F.lit(1).alias("guest"))),
        F.when(F.col("key") == F.lit(first), F.struct(F.lit(len(cuts)).alias("range"), F.lit(1).alias("guest"))),
    )
    in_range = Window.partitionBy("range").orderBy("guest", "key", "text")
    placed = docs.select("*", F.inline(F.filter(places, lambda p: p.isNotNull())))
    following = placed.select(
        "*",
        F.row_number().over(in_range).alias("place"),
        F.lead("key").over(in_range).alias("next_key"),
        F.lead("text").over(in_range).alias("next_text"),
    )
    return following.filter("guest = 0").drop("guest")


def _blocks(c0: str, c1: str) -> list[Column]:
    """The bits of a fingerprint, cut into blocks of `_BLOCK_BITS`."""
    part = lambda c, start, bits: F.shiftrightunsigned(c, start).bitwiseAND(F.lit((1 << bits) - 1)).cast("int")
    return [part(c, start, 14) for c in (c0, c1) for start in range(0, 56, 14)] + [part(c0, 56, 8).bitwiseOR(F.shiftleft(part(c1, 56, 8), 8))]


def _allowances(radius: int) -> list[int]:
    """In how many bits each block may differ, so that no pair within the radius exceeds all of them; -1 for blocks not needed."""
    share, more = divmod(radius + 1, len(_BLOCK_BITS))
    return [share - 1 + (k >= len(_BLOCK_BITS) - more) for k in range(len(_BLOCK_BITS))]


def near_fingerprints(fingerprints: DataFrame, queries: DataFrame, radius: int = RADIUS) -> DataFrame:
    """`(bits0, bits1, near, found)`: what lies within `radius` bits of each query.

    `near` counts the rows of `fingerprints`; `found` lists their distinct fingerprints but the query's
    own as hex digits, in order. Equal fingerprints are counted first, so copies don't multiply.

    Every fingerprint is stored once per block under that block's bits. If two differed in more bits
    than allowed in every block, they would differ in more than `radius` altogether, so a query finds
    all by looking up its blocks with every choice of up to the allowed number of bits flipped.
    """
    allowed = _allowances(radius)
    flips = [[sum(1 << b for b in c) for n in range(most + 1) for c in combinations(range(bits), n)] for bits, most in zip(_BLOCK_BITS, allowed)]
    # One number for a block and its bits.
    place = lambda k, bits: bits.bitwiseOR(F.lit(k << 16))
    stored = fingerprints.groupBy("bits0", "bits1").agg(F.count("*").alias("copies"))
    stored = stored.select("*", F.explode(F.array(*(place(k, b) for k, b in enumerate(_blocks("bits0", "bits1"))))).alias("place"))
    masks = queries.sparkSession.createDataFrame([(k, f) for k, block in enumerate(flips) for f in block], "block int, flip int")
    asked = queries.select(F.col("bits0").alias("q0"), F.col("bits1").alias("q1")).distinct()
    asked = asked.select("*", F.posexplode(F.array(*(place(k, b) for k, b in enumerate(_blocks("q0", "q1"))))).alias("block", "bits"))
    asked = asked.join(F.broadcast(masks), "block").select("q0", "q1", F.col("bits").bitwiseXOR(F.col("flip")).alias("place"))

    # A pair that several blocks lead to is taken from the first of them only.
    first = F.lit(None).cast("int")
    for k, (q, b) in reversed(list(enumerate(zip(_blocks("q0", "q1"), _blocks("bits0", "bits1"))))):
        first = F.when(F.bit_count(q.bitwiseXOR(b)) <= allowed[k], k).otherwise(first)
    near = (distance("q0", "q1", "bits0", "bits1") <= radius) & (F.shiftright(stored["place"], 16) == first)
    found = asked.join(stored, (asked["place"] == stored["place"]) & near)
    other = (F.col("q0") != F.col("bits0")) | (F.col("q1") != F.col("bits1"))
    return found.groupBy(F.col("q0").alias("bits0"), F.col("q1").alias("bits1")).agg(
        F.sum("copies").alias("near"), F.array_sort(F.collect_list(F.when(other, as_hex(found["bits0"], found["bits1"])))).alias("found")
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited copy whose last quarter is the start of the next document.

    `near_edited` and `near_next` are the shares of equal bits with the edited copy and with the next
    document. For ids divisible by 20, `near_documents` counts the other documents within `RADIUS` bits,
    and `near_fingerprints` names them: it lists the fingerprints they have, other than the row's own.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(_FIRST)).alias("key"))
    quarter = F.floor(F.char_length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - quarter), F.substring("next_text", F.lit(1), quarter))
    rows = with_next_text(keyed).select(
        "range",
        "place",
        "doc_id",
        "key",
        F.xxhash64("text").alias("text_key"),
        "next_key",
        F.xxhash64("next_text").alias("next_text_key"),
        F.char_length("text").cast("long").alias("n_chars"),
        "text",
        edited.alias("edited"),
    )
    sha = F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256")
    kept = [c for c in rows.columns if c not in ("text", "edited")]
    both = rows.select(*kept, sha, F.posexplode(F.array("text", "edited")).alias("side", "text"))
    prints = simhash(both).checkpoint()

    own, changed = prints.filter("side = 0").drop("side"), prints.filter("side = 1")
    changed = changed.select("range", "place", F.col("bits0").alias("e0"), F.col("bits1").alias("e1"))
    following = own.select(F.col("key").alias("next_key"), F.col("text_key").alias("next_text_key"), F.col("bits0").alias("n0"), F.col("bits1").alias("n1")).distinct()
    near = near_fingerprints(own, own.filter("doc_id % 20 = 0"))
    joined = own.join(changed, ["range", "place"]).join(following, ["next_key", "next_text_key"])
    joined = joined.join(near, ["bits0", "bits1"], "left")
    return joined.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_hex("bits0", "bits1").alias("fingerprint"),
        as_hex("e0", "e1").alias("edited_fingerprint"),
        (1 - distance("bits0", "bits1", "e0", "e1") / BITS).alias("near_edited"),
        (1 - distance("bits0", "bits1", "n0", "n1") / BITS).alias("near_next"),
        F.when(F.col("doc_id") % 20 == 0, F.col("near") - 1).alias("near_documents"),
        F.when(F.col("doc_id") % 20 == 0, F.col("found")).alias("near_fingerprints"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all `documents`, compared with edited copies and neighbours."""
    return compare_with_edits(id_and_text(read_table(spark, data_dir, "documents"), "doc_id", "text"))
