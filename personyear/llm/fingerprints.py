"""Order-sensitive document fingerprints (order MinHash).

A text's k-mers are its runs of :data:`KMER` words, numbered by occurrence so
that repeats count.  Their hashes are dealt over :data:`BINS` bins; each bin keeps
its two smallest ones, puts them in text order and hashes the pair.  Moving or
editing part of a text changes the pairs it touches, so the share of equal pairs
follows the edit distance, where a plain MinHash ignores order.

Everything is native expressions.  A k-mer is one long: hash bits on top, its
place in the text in the lowest :data:`PLACE_BITS`, so sorting longs brings
equal k-mers together in text order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from personyear.llm.scratch import Scratch

KMER = 3
BINS_LOG2 = 6
BINS = 1 << BINS_LOG2
PLACE_BITS = 24
# Scripts written without spaces count every character as a word.
_SINGLE = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
_WORD = rf"[{_SINGLE}]|[^\s{_SINGLE}]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _same(a: Column, b: Column, bits: int) -> Column:
    """Whether two longs agree above their lowest ``bits``."""
    return F.shiftrightunsigned(a.bitwiseXOR(b), bits) == 0


def _placed(hashed: Column, place: Column) -> Column:
    low = (1 << PLACE_BITS) - 1
    return hashed.bitwiseAND(F.lit(~low)).bitwiseOR(place.bitwiseAND(F.lit(low)))


def order_minhash(text: Column) -> Column:
    """The fingerprint: at most one long per bin, the bin in its highest bits.

    Equal texts have equal fingerprints; null and wordless texts have an empty
    one, texts of fewer than :data:`KMER` words one of shorter runs.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), F.lit(0))

    def kmers(w: Column) -> Column:
        return F.transform(w, lambda x, i: _placed(F.xxhash64(x, *[F.get(w, i + k) for k in range(1, KMER)]), i.cast("long")))

    def occurrence(s: Column, x: Column, i: Column) -> Column:
        # How many equal k-mers stand before place i, by halving steps; most have none.
        steps = F.array(*[F.lit(1 << b) for b in reversed(range(PLACE_BITS))])
        count = F.aggregate(steps, F.lit(0), lambda n, step: F.when(
            (i - n - step >= 0) & _same(F.get(s, F.greatest(i - n - step, F.lit(0))), x, PLACE_BITS), n + step).otherwise(n))
        return F.when((i > 0) & _same(F.get(s, F.greatest(i - 1, F.lit(0))), x, PLACE_BITS), count).otherwise(F.lit(0))

    def numbered(s: Column) -> Column:
        return F.transform(s, lambda x, i: _placed(F.xxhash64(F.shiftright(x, PLACE_BITS), occurrence(s, x, i)), x))

    def smallest_two(s: Column) -> Column:
        return F.filter(s, lambda x, i: (i < 2) | ~_same(F.get(s, F.greatest(i - 2, F.lit(0))), x, 64 - BINS_LOG2))

    def pairs(s: Column) -> Column:
        def pair(x: Column, i: Column) -> Column:
            after = F.get(s, i + 1)
            mate = F.when(_same(after, x, 64 - BINS_LOG2), after)
            place = lambda v: v.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
            a, b = F.shiftright(x, PLACE_BITS), F.shiftright(mate, PLACE_BITS)
            ordered = F.when(place(mate) < place(x), F.xxhash64(b, a)).otherwise(F.xxhash64(a, b))
            tagged = F.shiftrightunsigned(ordered, BINS_LOG2).bitwiseOR(x.bitwiseAND(F.lit(-1 << (64 - BINS_LOG2))))
            return F.when((i == 0) | ~_same(F.get(s, F.greatest(i - 1, F.lit(0))), x, 64 - BINS_LOG2), tagged)
        return F.array_compact(F.transform(s, pair))

    return _let(_let(_let(_let(words, lambda w: F.sort_array(kmers(w))), lambda s: F.sort_array(numbered(s))), smallest_two), pairs)


def likeness(a: Column, b: Column) -> Column:
    """The share of bins, of those that either fingerprint fills, with equal
    pairs; 1 for two empty fingerprints."""
    bins = lambda f: F.transform(f, lambda x: F.shiftrightunsigned(x, 64 - BINS_LOG2))
    return F.coalesce(F.try_divide(F.size(F.array_intersect(a, b)), F.size(F.array_union(bins(a), bins(b)))), F.lit(1.0))


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as text: its pairs as hexadecimal numbers, by bin."""
    return F.array_join(F.transform(fingerprint, lambda x: F.hex(x)), " ")


def text_likeness(a: str, b: str) -> float:
    """:func:`likeness` of two fingerprints written as text."""
    a, b = ({int(x, 16) for x in f.split()} for f in (a, b))
    bins = {x >> (64 - BINS_LOG2) for x in a | b}
    return len(a & b) / len(bins) if bins else 1.0


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block: int = 256) -> DataFrame:
    """How fingerprints follow edits: every text against itself with its last
    third replaced by the start of the next document (by descending id; after
    the last comes the first), and against that next document.

    One row per document: id, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.  Ids are whole
    numbers and should be unique; a null id comes last.  Null texts are empty.

    Texts move once, to blocks of ``block`` consecutive ids, where the next
    text is at hand; only each block's last document looks into another one.
    """
    scratch = Scratch(docs.sparkSession, "fingerprints")
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = (docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), order_minhash(F.col(text_col)).alias("print"))
            .withColumn("block", F.coalesce(F.floor(F.col("id") / block), F.lit(-(1 << 62)))))
    order = Window.partitionBy("block").orderBy(F.col("id").desc_nulls_last(), "text")

    def compared(df: DataFrame, *more: Column) -> DataFrame:
        moved = F.floor(F.length("text") / 3).cast("int")
        edited = F.concat(F.left("text", F.length("text") - moved), F.left("next_text", moved))
        return (df.withColumn("edited", edited).withColumn("edited_print", order_minhash(F.col("edited")))
                .select("id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                        fingerprint_text(F.col("print")).alias("fingerprint"),
                        fingerprint_text(F.col("edited_print")).alias("edited_fingerprint"),
                        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
                        likeness(F.col("print"), F.col("next_print")).alias("near_next"), *more))

    edge = F.col("first") | F.col("last")
    inside = (base.withColumn("next_text", F.lead("text").over(order)).withColumn("next_print", F.lead("print").over(order))
              .withColumn("first", F.row_number().over(order) == 1).withColumn("last", F.col("next_text").isNull()))
    done = scratch.write(compared(inside, "block", "first", "last", F.when(edge, F.col("text")).alias("text"),
                                  F.when(edge, F.col("print")).alias("print")), "blocks")

    heads = done.where("first").select(F.col("block").alias("next_block"), F.col("text").alias("next_text"),
                                       F.col("print").alias("next_print"))
    tails = (done.where("last").select("id", "block", "text", "print").join(_next_block(done.where("last").select("block")), "block")
             .join(heads, "next_block"))
    columns = [F.col("id").alias(id_col), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return done.where("not last").select(*columns).unionAll(compared(tails).select(*columns))


def _next_block(blocks: DataFrame) -> DataFrame:
    """(block, next_block): the next lower one; after the lowest, the highest.
    Looked up within groups of blocks, then between the groups."""
    grouped = blocks.withColumn("range", F.floor(F.col("block") / 4096))
    ranges = grouped.groupBy("range").agg(F.max("block").alias("top"))
    down = Window.orderBy(F.col("range").desc())
    ranges = ranges.select("range", F.coalesce(F.lead("top").over(down), F.max("top").over(Window.partitionBy())).alias("beyond"))
    within = F.lead("block").over(Window.partitionBy("range").orderBy(F.col("block").desc()))
    return grouped.withColumn("within", within).join(ranges, "range").select("block", F.coalesce("within", "beyond").alias("next_block"))
