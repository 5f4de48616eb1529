"""Document fingerprints that keep every shingle hash below a fixed fraction of all hashes.

Such a sketch grows with its text, so a short text can be looked for in a long one, and the
sketch of two texts together is the union of theirs. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.llm.texts import WORD_BREAK

SHINGLE = 5
FRACTION = 0.25


def _limit(fraction: float) -> int:
    return int(-(2**63) + fraction * 2**64)


def _below(hashes: Column, fraction: float) -> Column:
    """Those of the ``hashes`` below ``fraction``, or the smallest one if there are none."""
    kept = F.filter(hashes, lambda h: h < _limit(fraction))
    return F.when((F.size(kept) > 0) | (F.size(hashes) == 0), kept).otherwise(F.array(F.array_min(hashes)))


def sketch(text: Column, shingle: int = SHINGLE, fraction: float = FRACTION) -> Column:
    """The sorted hashes of the text's word shingles that lie below ``fraction``.

    A text with fewer words than a shingle is one shingle; one without words has an empty
    sketch. If no hash lies below ``fraction`` the smallest one is kept, so no other sketch is empty.
    """
    words = F.filter(F.split(text, WORD_BREAK), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        last = F.greatest(F.size(h) - shingle, F.lit(0))
        # Missing words of a short text are nulls, which leave the hash as it is.
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(h, i + n) for n in range(shingle)]))

    # A one-element array and its transform give the intermediate result a name.
    found = F.transform(F.array(hashes), lambda h: F.when(F.size(h) > 0, shingles(h)).otherwise(F.array().cast("array<bigint>")))
    return F.transform(found, lambda s: F.sort_array(F.array_distinct(_below(s, fraction))))[0]


def merged(left: Column, right: Column, fraction: float = FRACTION) -> Column:
    """The sketch of two texts together."""
    return F.sort_array(_below(F.array_union(left, right), fraction))


def contained(part: Column, whole: Column, fraction: float = FRACTION) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` has; 1 for an empty part.

    Null where ``part`` is too short to have a hash below ``fraction``: a longer text may hold
    it all and yet not have its smallest hash in the sketch.
    """
    known = F.filter(part, lambda h: h < _limit(fraction))
    share = F.when(F.size(known) > 0, F.size(F.array_intersect(known, whole)) / F.size(known))
    return F.when(F.size(part) == 0, 1.0).otherwise(share)


def likeness(left: Column, right: Column) -> Column:
    """Estimated shared fraction of all shingles of two texts; 1 for two empty ones."""
    both = F.size(F.array_union(left, right))
    return F.when(both == 0, 1.0).otherwise(F.size(F.array_intersect(left, right)) / both)


def fingerprint(hashes: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def _interval(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` lie below ``key``, by binary search."""
    steps = F.array(*[F.lit(1 << n) for n in reversed(range(len(bounds).bit_length()))])
    sorted_ = F.array(*[F.lit(b).cast("long") for b in bounds])
    return F.aggregate(
        steps, F.lit(0), lambda at, n: F.when(F.coalesce(F.get(sorted_, at + n - 1) < key, F.lit(False)), at + n).otherwise(at)
    )


def with_next(docs: DataFrame, columns: list[str], parts: int) -> DataFrame:
    """Add ``next_*``: the columns of the document with the next smaller ``doc_id``.

    The smallest document is followed by the largest. Ids are cut into ``parts`` intervals at
    ids of the table, found by approximate quantiles, so each interval is a window of its
    own; the document at each cut also joins the interval above it, as its last row. Equal
    ids are ordered by their text hash, null ids come last.
    """
    lowest = -(2**63)
    keyed = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)))
    levels = [n / parts for n in range(1, parts)]
    found = keyed.agg(F.max("_key"), F.percentile_approx("_key", levels or [0.5], 50 * parts)).first()
    if found[0] is None:
        bounds, largest = [], lowest
    else:
        bounds, largest = sorted({*found[1]} - {found[0]}) if levels else [], found[0]
    own = _interval(F.col("_key"), bounds)
    at_cut = F.col("_key").isin(bounds) if bounds else F.lit(False)
    homes = F.filter(
        F.array(
            F.struct(own.alias("part"), F.lit(False).alias("guest")),
            F.when(at_cut, F.struct((own + 1).alias("part"), F.lit(True).alias("guest"))),
            F.when(F.col("_key") == largest, F.struct(F.lit(0).alias("part"), F.lit(True).alias("guest"))),
        ),
        lambda home: home.isNotNull(),
    )
    dealt = keyed.withColumn("_home", F.explode(homes))
    order = Window.partitionBy("_home.part").orderBy(
        (F.col("_home.guest") & (F.col("_key") == largest) & (F.col("_home.part") == 0)).asc(), F.desc("_key"), "text_hash"
    )
    follow = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    return dealt.select("*", *follow).filter("NOT _home.guest").drop("_key", "_home")


def edited_likeness(docs: DataFrame, parts: int, text: str = "text") -> DataFrame:
    """Fingerprint each document and a copy whose last third comes from the next document.

    The last ``floor(n_chars / 3)`` characters are replaced by as many (or all) first ones of
    the document with the next smaller id. Gives both fingerprints and the likeness of the
    document to its edited copy and to the next document, with containment beside each. A
    null text is an empty one. Equal texts have equal fingerprints.
    """
    rows = docs.select("doc_id", F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    pairs = with_next(rows, ["text"], parts)
    cut = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - cut), F.substring("next_text", F.lit(1), cut))
    pairs = pairs.select("doc_id", F.length("text").cast("long").alias("n_chars"), "text", "next_text", edited.alias("edited"))
    sketched = pairs.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        sketch(F.col("text")).alias("own"), sketch(F.col("edited")).alias("changed"), sketch(F.col("next_text")).alias("next"),
    )
    own, changed, following = F.col("own"), F.col("changed"), F.col("next")
    return sketched.select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprint(own).alias("fingerprint"), fingerprint(changed).alias("edited_fingerprint"),
        likeness(own, changed).alias("near_edited"), likeness(own, following).alias("near_next"),
        contained(own, changed).alias("contained_edited"), contained(own, following).alias("contained_next"),
    )
