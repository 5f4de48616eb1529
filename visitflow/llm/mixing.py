"""Mixing sources to target weights, block by block.

The words of each source are packed end to end and cut into blocks of equal length. A source
gets as many slots as its target holds blocks. How many of them go to each output shard is a
multinomial draw, made before there are slots; so a shard's counts per source vary, while each
source keeps its total. A source's slots
walk through its blocks by a pseudorandom permutation: all blocks once before any repeats.
Joining slots and blocks by source and index gives the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.llm.numbering import running_total
from visitflow.llm.storage import stored
from visitflow.llm.texts import WORD_BREAK

SLOT_RUN = 1 << 14

# A place between the white space after a word and the next word.
_BEFORE_WORD = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"


def word_count(text: str = "text") -> Column:
    """Words of a text; a null text has none."""
    words = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), WORD_BREAK), lambda w: w != "")
    return F.size(words).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target size per source: ``share`` of all sizes, split by weight, at most ``most`` times its size.

    ``sizes`` has one row per source. Sources take the weights in turn, in code-point order
    with null last. What a full source cannot take goes to the others by weight. All full
    sources have the lowest ratios of limit to weight, so one pass in that order finds them.
    Adds ``number`` (from 0) and ``target``.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    ranked = sizes.withColumn("number", (F.row_number().over(order) - 1).cast("long"))
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = ranked.withColumn("_weight", F.get(turn, F.pmod("number", F.lit(len(weights))).cast("int")))
    ranked = ranked.withColumn("_limit", F.col("source_size") * F.lit(float(most)))
    filling = Window.orderBy(F.col("_limit") / F.col("_weight"), "number")
    before, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    levels = ranked.withColumn("_level", left / F.sum("_weight").over(rest))
    # The level at the first source that is not full; none if all are.
    open_ = F.when(F.col("_level") * F.col("_weight") < F.col("_limit"), F.col("_level"))
    levels = levels.withColumn("_level", F.min(F.struct(open_.isNull(), F.col("_limit") / F.col("_weight"), "number", open_.alias("level"))).over(everything)["level"])
    target = F.coalesce(F.least(F.col("_level") * F.col("_weight"), "_limit"), "_limit")
    return levels.withColumn("target", target).drop("_weight", "_limit", "_level")


def permuted(index: Column, size: Column, *key: Column, rounds: int = 24) -> Column:
    """The place of ``index`` in a pseudorandom permutation of 0 to ``size`` - 1 chosen by ``key``.

    Each round pairs the numbers by reflection about a random point, and a hash of the pair
    decides whether the two change places. That is a permutation for any size.
    """

    def round_(at: Column, n: Column) -> Column:
        other = F.pmod(F.xxhash64(F.lit("reflect"), n, *key) - at, size)
        swap = F.pmod(F.xxhash64(F.greatest(at, other), n, *key), F.lit(2)) == 1
        return F.when(swap, other).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index.cast("long"), round_)


def _listed(rows: DataFrame, count: str, name: str) -> DataFrame:
    """Each row ``count`` times, numbered from 0 in column ``name``.

    The numbers are listed run by run, so that no array holds all of a large count's. The few
    runs become many rows: they are dealt to all tasks, and never sent to each of them.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = rows.filter(F.col(count) > 0).withColumn("_run", F.explode(F.sequence(F.lit(0), F.floor((F.col(count) - 1) / SLOT_RUN))))
    last = F.least((F.col("_run") + 1) * SLOT_RUN, count) - 1
    dealt = runs.repartition(tasks, F.xxhash64(*rows.columns, "_run"))
    return dealt.withColumn(name, F.explode(F.sequence(F.col("_run") * SLOT_RUN, last))).drop("_run")


def shard_counts(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """How many of each source's ``slots`` every shard gets: a multinomial draw of that many.

    ``sources`` has one row per source, with its ``number``. Adds ``shard``, ``count`` and
    ``before``, the source's slots in earlier shards. Shards that draw none have no row.
    """
    shard = F.pmod(F.xxhash64(F.lit(seed), "number", "_draw"), F.lit(shards)).alias("shard")
    counts = _listed(sources, "slots", "_draw").groupBy(*sources.columns, shard).agg(F.count("*").alias("count"))
    earlier = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))


def mix(
    docs: DataFrame,
    text: str = "text",
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block: int = 128,
    shards: int = 64,
    seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """The sized documents, and the mix as pieces of documents.

    The first table has ``doc_id``, ``source``, ``size``, ``start`` (the document's first
    word in its source's stream), ``number`` (of the source), ``source_size`` and ``target``.
    The second has one row for each piece of a document in a slot of the mix: ``shard``,
    ``slot`` (its order in the shard), ``turn`` (earlier passes over the source), ``number``,
    ``start``, ``first`` (word of the document) and ``length`` (the words taken).
    Documents without words are in no slot.
    """
    sized = docs.select("doc_id", "source", word_count(text).alias("size"), F.xxhash64(text).alias("text_hash"))
    sized = stored(sized, "mix_sized")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    sources = stored(sources, "mix_sources")
    numbered = sized.withColumnRenamed("source", "_source").join(
        sources, F.col("_source").eqNullSafe(F.col("source"))
    ).drop("_source")
    placed = stored(
        running_total(numbered, "number", ["doc_id", "text_hash"], F.col("size"), "start"), "mix_streams"
    )

    end = F.col("start") + F.col("size")
    pieces = placed.filter("size > 0").select(
        "number", "start", "size",
        F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((end - 1) / block))).alias("index"),
    )
    begin = F.greatest(F.col("index") * block, "start")
    stop = F.least((F.col("index") + 1) * block, end)
    pieces = pieces.withColumn("first", begin - F.col("start")).withColumn("length", stop - begin).drop("size")

    blocks = F.ceil(F.col("source_size") / block)
    slots = F.round(F.col("target") / F.col("source_size") * blocks).cast("long")
    filled = sources.filter("source_size > 0").select("number", blocks.alias("blocks"), slots.alias("slots"))
    drawn = _listed(shard_counts(filled, shards, seed), "count", "_at").withColumn("_draw", F.col("before") + F.col("_at"))
    turn = F.floor(F.col("_draw") / F.col("blocks"))
    slots = drawn.select(
        "number",
        permuted(F.col("_draw") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("number"), turn).alias("index"),
        turn.alias("turn"),
        "shard",
        F.xxhash64(F.lit(seed + 1), "number", "_draw").alias("slot"),
    )
    return placed, slots.hint("merge").join(pieces, ["number", "index"])


def taken_words(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it.

    Words count as often as they are taken. A null text has no words. Null is a source of its
    own, after all others. Repeated rows are documents of their own.
    """
    placed, mixed = mix(docs, text, **options)
    taken = mixed.groupBy("number", "start").agg(F.sum("length").alias("taken"))
    found = placed.withColumn("_at", F.when(F.col("size") > 0, F.col("start")))
    joined = found.join(taken.withColumnRenamed("start", "_at"), ["number", "_at"], "left")
    return joined.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mix as documents: a row of ``docs`` for each pass over its source that takes of it.

    What one pass takes of a document becomes one text, in the document's own order and with
    its white space; ``n_chars``, if there, is set anew. Documents without words, and those of
    which nothing is taken, are left out. Rows that repeat an id, source and text are taken
    alike.
    """
    placed, mixed = mix(docs, text, **options)
    first = placed.filter("size > 0").groupBy("number", "source", "doc_id", "text_hash").agg(F.min("start").alias("start"))
    parts = F.sort_array(F.collect_list(F.struct(F.col("first").cast("int").alias("first"), F.col("length").cast("int").alias("length"))))
    taken = mixed.groupBy("number", "start", "turn").agg(parts.alias("_parts")).join(first, ["number", "start"])
    taken = taken.select("source", "doc_id", "text_hash", "_parts")
    rows = docs.select(
        F.struct("*").alias("_row"), F.col("doc_id").alias("_id"), F.col("source").alias("_source"),
        F.col(text).alias("_text"), F.xxhash64(text).alias("_hash"),
    )
    same = (
        F.col("_id").eqNullSafe(F.col("doc_id")) & F.col("_source").eqNullSafe(F.col("source")) & (F.col("_hash") == F.col("text_hash"))
    )
    # The first piece may be white space before the first word; it stays with that word.
    words = F.split(F.regexp_replace("_text", r"^[\x20\x09-\x0D]+", ""), _BEFORE_WORD)
    # The transform of a one-element array splits each text once, not once for each piece.
    pieces = F.transform(
        F.array(words),
        lambda w: F.array_join(F.transform("_parts", lambda p: F.array_join(F.slice(w, p["first"] + 1, p["length"]), "")), ""),
    )[0]
    mixed_rows = rows.join(taken, same).select("_row", pieces.alias("_taken"))
    columns = {c: F.col("_row")[c] for c in docs.columns} | {text: F.col("_taken")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length("_taken").cast(docs.schema["n_chars"].dataType)
    return mixed_rows.select(*[value.alias(name) for name, value in columns.items()])
