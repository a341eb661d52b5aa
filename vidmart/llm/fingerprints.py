"""Document fingerprints as a homomorphic multiset hash of paragraphs.

A paragraph is a non-empty line.  Two 64-bit hashes spread each paragraph over a
wide vector of counters, packed two to an integer; a document's
fingerprint is the sum of its paragraphs' vectors, modulo a power of two.  So
the order of paragraphs does not matter, and adding or removing a paragraph is
one vector addition or subtraction.  Because every counter is a sum of random
signs, the distance of two fingerprints also estimates how many paragraphs
differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

SEEDS = (11, 23)
#: Two counters of 30 bits in each packed integer.  No text has enough lines to fill one, and two integers can be added.
COUNTER_BITS, COUNTERS = 30, 2
MODULUS_MASK = (1 << COUNTER_BITS * COUNTERS) - 1
LOWEST_BITS = sum(1 << COUNTER_BITS * i for i in range(COUNTERS))


def fingerprint(text: Column) -> Column:
    """The vector as ``array<bigint>``: paragraph count, one plain hash sum per seed, packed counters.

    A null or empty text gives the zero vector.
    """
    paragraphs = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda p: p != "")
    # The sums of a seed share its hashes as the argument of one function.  As expressions side by side, each of them
    # would split the text and hash its paragraphs again.
    sums = F.transform(F.array(*[paragraph_hashes(paragraphs, seed) for seed in SEEDS]), lambda hashes: F.array(
        modular_sum(hashes, 0, MODULUS_MASK), *[modular_sum(hashes, shift, LOWEST_BITS) for shift in range(COUNTER_BITS)]))
    return F.concat(F.array(F.size(paragraphs).cast("long")), F.flatten(sums))


def paragraph_hashes(paragraphs: Column, seed: int) -> Column:
    return F.transform(paragraphs, lambda p: F.xxhash64(F.lit(seed), p))


def modular_sum(hashes: Column, shift: int, mask: int) -> Column:
    """Sum of the masked bits of every hash, ``shift`` bits to the right."""
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: (
        total + F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(mask))).bitwiseAND(F.lit(MODULUS_MASK)))


def combine(left: Column, right: Column, sign: int = 1) -> Column:
    """Fingerprint of two texts' paragraphs together (``sign`` 1) or of the left without the right's (-1)."""
    return F.zip_with(left, right, lambda a, b: (a + sign * b).bitwiseAND(F.lit(MODULUS_MASK)))


def as_text(vector: Column) -> Column:
    """Fixed-width lowercase hexadecimal."""
    return F.array_join(F.transform(vector, lambda v: F.lower(F.lpad(F.hex(v), COUNTER_BITS * COUNTERS // 4, "0"))), "")


def signed_counters(vector: Column) -> Column:
    """The counters as sums of random signs: twice the ones minus the number of paragraphs."""
    packed = F.concat(*[F.slice(vector, 3 + s * (COUNTER_BITS + 1), COUNTER_BITS) for s in range(len(SEEDS))])
    count = F.element_at(vector, 1)

    def counters(shift: int) -> Column:
        return F.transform(packed, lambda v: (2 * F.shiftright(v, shift).bitwiseAND(F.lit((1 << COUNTER_BITS) - 1))
                                              - count).cast("double"))

    return F.concat(*[counters(COUNTER_BITS * i) for i in range(COUNTERS)])


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of paragraphs in common, from signed counters: 1 for equal ones, about 0 for unrelated ones."""
    def square_sum(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda total, v: total + v * v)

    apart = square_sum(F.zip_with(left, right, lambda a, b: a - b))
    size = square_sum(left) + square_sum(right)
    return F.when(size > 0, F.greatest(F.lit(0.0), 1 - apart / size)).otherwise(F.lit(1.0))


def range_bins(docs: DataFrame, rows_per_bin: int) -> list[int]:
    """Ids that start the bins, descending; each is the id of a row, the largest first."""
    rows, largest = docs.agg(F.count("doc_id"), F.max("doc_id")).first()
    if not rows:
        return []
    bins = min(1 << 16, -(-rows // rows_per_bin))
    shares = [i / bins for i in range(1, bins)]
    inner = docs.agg(F.percentile_approx("doc_id", shares, 100_000)).first()[0] if shares else []
    return sorted({largest, *inner}, reverse=True)


def bin_of(key: Column, heads: list[int]) -> Column:
    """Position of the last head that is at or above ``key``, found in two steps of about a square root each."""
    step = max(1, round(len(heads) ** 0.5))
    groups = [heads[i:i + step] for i in range(0, len(heads), step)]

    def at_or_above(values: Column) -> Column:
        return F.size(F.filter(values, lambda h: h >= key))

    outer = at_or_above(F.array(*[F.lit(g[0]) for g in groups]))
    return (outer - 1) * step + at_or_above(F.element_at(F.array(*[F.array(*map(F.lit, g)) for g in groups]), outer)) - 1


def with_next_text(docs: DataFrame, rows_per_bin: int = 5_000) -> DataFrame:
    """doc_id, text and ``next_text``: the text of the next document in descending id order, the first after the last.

    Rows are dealt to bins of consecutive ids; the first row of every bin also visits the
    bin before it, so texts move once and no task sees more than a bin.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    heads = range_bins(docs, rows_per_bin)
    if not heads:
        return texts.withColumn("next_text", F.col("text"))
    home = bin_of(F.col("doc_id"), heads)
    visited = (home + (len(heads) - 1)) % len(heads)
    is_head = F.col("doc_id").isin(heads) if len(heads) < 8 else F.element_at(
        F.array(*map(F.lit, heads)), home + 1) == F.col("doc_id")
    placed = texts.select("*", F.explode(
        F.when(is_head, F.array(F.struct(home.alias("bin"), F.lit(0).alias("guest")),
                                F.struct(visited.alias("bin"), F.lit(1).alias("guest"))))
        .otherwise(F.array(F.struct(home.alias("bin"), F.lit(0).alias("guest"))))).alias("place"))
    in_order = Window.partitionBy("place.bin").orderBy("place.guest", F.col("doc_id").desc(), "text")
    return (placed.withColumn("next_text", F.lead("text").over(in_order))
            .filter("place.guest = 0").select("doc_id", "text", "next_text"))


def edited_text(text: Column, next_text: Column) -> Column:
    """The last half of the characters replaced by as many first ones of the next text."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(next_text, F.lit(1), half))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited text, and how alike they and the next document's are.

    ``docs`` needs doc_id and text; other columns are ignored.  A null text
    counts as empty, a single document is its own next one, rows without an id
    are left out, an empty table gives no rows.
    """
    pairs = with_next_text(docs.filter(F.col("doc_id").isNotNull()))
    edited = pairs.withColumn("edited", edited_text(F.col("text"), F.col("next_text")))
    vectors = edited.select("doc_id", F.length("text").cast("long").alias("n_chars"),
                            F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("text")).alias("own"),
                            fingerprint(F.col("edited")).alias("changed"),
                            fingerprint(F.col("next_text")).alias("next"))
    signed = vectors.select("*", *[signed_counters(F.col(c)).alias(f"{c}_signs") for c in ("own", "changed", "next")])
    return signed.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
                         as_text(F.col("changed")).alias("edited_fingerprint"),
                         likeness(F.col("own_signs"), F.col("changed_signs")).alias("near_edited"),
                         likeness(F.col("own_signs"), F.col("next_signs")).alias("near_next"))
