"""Matching users by vocabulary overlap.

score(a, b) is the number of words both a's and b's vocabularies hold.

Best matches and scores of all pairs are found block by block, see :mod:`kindred.operators.blocks`.
Rare words and chosen users can also be joined with per-word posting lists. A word held
by ``n`` users yields ``n * (n - 1)`` pairs and one word can be held by a
large share of all users, so a word's users are split into hash blocks of
about ``block_size`` and its posting list is one bounded array per block.
Every edge ``(user, word)`` is joined to each block of its word; those rows
(edge-sized, not pair-sized) are repartitioned by ``user`` and only then
exploded into pairs, so the pairs are counted and ranked inside the task
that produced them and never cross the network. The split is exact: every
pair of a word's users meets in exactly one (edge, block) row. Words held by
a single user make no pair and are dropped first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kindred.operators.blocks import BLOCK_USERS, PAIR_BLOCK_USERS, compared
from kindred.operators.vocab import SEP
from kindred.session import stored

DEFAULT_BLOCK = 1024


def _word_blocks(edges: DataFrame, block_size: int, min_users: int) -> DataFrame:
    """``(word, nb)``: number of hash blocks for each word held by ``min_users`` or more."""
    return (
        edges.groupBy("word")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= min_users)
        .select("word", F.ceil(F.col("_n") / F.lit(block_size)).cast("int").alias("nb"))
    )


def _block_range(nb) -> F.Column:
    return F.explode(F.sequence(F.lit(0), nb - F.lit(1)))


def posting_blocks(edges: DataFrame, key: str = "uid", block_size: int = DEFAULT_BLOCK,
                   min_users: int = 2, blocks: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``(word, nb)`` block counts and ``(word, b, others)`` bounded posting arrays.

    Callers that know the words' numbers of users pass ``blocks`` themselves.
    """
    e = edges.select(F.col(key).alias("other"), "word")
    blocks = blocks if blocks is not None else _word_blocks(e, block_size, min_users)
    keyed = e.join(blocks, "word").withColumn("b", F.pmod(F.xxhash64("other"), F.col("nb")).cast("int"))
    # Without this, all blocks of a word would be gathered where its edges were joined.
    postings = keyed.repartition("word", "b").groupBy("word", "b").agg(F.collect_list("other").alias("others"))
    return blocks, postings


def _pair_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


def _pairs_from(chosen: DataFrame, blocks: DataFrame, postings: DataFrame,
                by_user: Column | None = None) -> DataFrame:
    """``(user, other)`` rows: each chosen edge against every posting block of its word.

    With ``by_user``, an expression for the user, the result is
    hash-partitioned by it: edges are brought together with their blocks first
    and only then exploded.
    """
    # A popular word's edges are spread before each one is repeated for all blocks.
    counted = chosen.join(blocks, "word").repartition("word", "user")
    reps = counted.select("user", "word", _block_range(F.col("nb")).alias("b"))
    joined = reps.join(postings, ["word", "b"]).select("user", "others")
    if by_user is not None:
        # An explicit count keeps adaptive execution from merging these small,
        # edge-sized partitions: the pairs they explode into are the real work.
        joined = joined.repartition(_pair_partitions(chosen), by_user)
    return joined.select("user", F.explode("others").alias("other"))


def overlap_scores(edges: DataFrame, key: str = "uid", block_size: int = PAIR_BLOCK_USERS,
                   min_overlap: int = 1) -> DataFrame:
    """``(user, other, score)`` for every ordered pair of distinct users sharing a word.

    Each task returns the finished scores of ``block_size`` users with as many others,
    so the pairs are neither shuffled nor added up.
    """
    ids = ordered_ids(edges, key)
    users = vocabularies(edges, ids, key)[0].join(ids.select(F.col("ix").alias("uid"), F.col(key).alias("name")), "uid")
    asked = users.select(F.col("name").alias("user"), "words", F.array("uid").alias("never"), F.lit(min_overlap).alias("least"))
    return compared(asked, users.select("uid", F.col("name").alias("other"), "words"), block_users=block_size)


def overlap_with(chosen: DataFrame, edges: DataFrame, key: str = "uid",
                 block_size: int = DEFAULT_BLOCK, exclude_self: bool = True,
                 prepared: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Overlap scores of chosen users against everyone: ``(user, other, score)``.

    ``chosen`` holds ``(user, word)`` rows of the users asked about; only
    their pairs are formed, against bounded posting blocks of all users.
    ``prepared`` takes ``posting_blocks(edges, key, block_size, 1)`` built
    once, for callers (such as a stream) that match many times against the
    same edges.
    """
    blocks, postings = prepared or posting_blocks(edges, key, block_size, 1)
    pairs = _pairs_from(chosen, blocks, postings)
    if exclude_self:
        pairs = pairs.where(F.col("user") != F.col("other"))
    return pairs.groupBy("user", "other").agg(F.count(F.lit(1)).alias("score"))


def overlaps_of(edges: DataFrame, chosen: DataFrame, key: str = "uid") -> DataFrame:
    """The rows of :func:`overlap_scores` in which one of the ``chosen`` users takes part, on either side."""
    chosen = stored(chosen.select(key).distinct(), "chosen-users")
    ids = ordered_ids(edges, key)
    users = vocabularies(edges, ids, key)[0].join(ids.select(F.col("ix").alias("uid"), F.col(key).alias("name")), "uid")
    asked = users.join(chosen.withColumnRenamed(key, "name"), "name", "left_semi")
    asked = asked.select(F.col("name").alias("user"), "words", F.array("uid").alias("never"), F.lit(1).alias("least"))
    others = users.join(chosen.select(F.col(key).alias("name"), F.lit(True).alias("chosen")), "name", "left")
    other = F.struct("name", "chosen").alias("other")
    scores = compared(asked, others.select("uid", other, "words"), block_users=PAIR_BLOCK_USERS)
    both = F.array(F.struct("user", F.col("other.name").alias("other")), F.struct(F.col("other.name").alias("user"), F.col("user").alias("other")))
    # The other way round, pairs of two chosen users are there already.
    rows = scores.select("score", F.explode(F.when(F.col("other.chosen"), F.slice(both, 1, 1)).otherwise(both)).alias("pair"))
    return rows.select("pair.user", "pair.other", "score")


def ordered_ids(edges: DataFrame, key: str = "uid") -> DataFrame:
    """``(key, ix)``: a number for each user, counted from 0 in the keys' string order.

    A range-partitioned sort numbers the users of each partition without gathering
    them in one task; only the partitions' sizes are added up. The numbers are stored so
    every reader sees the same assignment.
    """
    users = edges.select(key).where(F.col(key).isNotNull()).distinct()
    ids = stored(users.orderBy(key).withColumn("_row", F.monotonically_increasing_id()), "user-ids")
    part = F.shiftright("_row", 33)  # the lower bits count the partition's rows
    before, first = 0, [F.lit(0).cast("bigint"), F.lit(0).cast("bigint")]
    for number, rows in sorted(tuple(r) for r in ids.groupBy(part).count().collect()):
        first += [F.lit(number).cast("bigint"), F.lit(before).cast("bigint")] if number else []
        before += rows
    return ids.select(key, (F.create_map(*first)[part] + F.col("_row") - F.shiftleft(part, 33)).alias("ix"))


def with_names(scores: DataFrame, ids: DataFrame, key: str = "uid") -> DataFrame:
    """``scores`` with the integer ids in ``user`` and ``other`` replaced by the users' own keys."""
    user = ids.select(F.col(key).alias("_user"), F.col("ix").alias("user"))
    other = ids.select(F.col(key).alias("_other"), F.col("ix").alias("other"))
    named = {"user": F.col("_user").alias("user"), "other": F.col("_other").alias("other")}
    return scores.join(user, "user").join(other, "other").select(*[named.get(c, F.col(c)) for c in scores.columns])


def with_ids(pairs: DataFrame, ids: DataFrame, key: str = "uid") -> DataFrame:
    """``(user, other)`` as integer ids; pairs of users without an id are left out."""
    user = ids.select(F.col(key).alias("user"), F.col("ix").alias("_user"))
    other = ids.select(F.col(key).alias("other"), F.col("ix").alias("_other"))
    return pairs.join(user, "user").join(other, "other").select(F.col("_user").alias("user"), F.col("_other").alias("other"))


def ranked_matches(scores: DataFrame, k: int) -> DataFrame:
    """Each user's ``k`` best others by score descending, then other ascending."""
    w = Window.partitionBy("user").orderBy(F.col("score").desc(), F.col("other").asc())
    return scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def best_matches(scores: DataFrame) -> DataFrame:
    """``(user, other, score)``: the single best other per user."""
    return ranked_matches(scores, 1).select("user", "other", F.col("score").cast("bigint"))


def top_k_matches(scores: DataFrame, k: int = 5) -> DataFrame:
    return ranked_matches(scores, k).select(
        "user", F.col("rank").cast("int"), "other", F.col("score").cast("bigint")
    )


def shared_words(pairs: DataFrame, edges: DataFrame, key: str = "uid") -> DataFrame:
    """Add ``shared``: the words both users of each ``(user, other, ...)`` row hold, sorted and joined.

    Both joins are on unique edge keys, so they fan out at most by the
    vocabulary size of one user. Rows whose users share no word are dropped
    (a match always shares at least one).
    """
    mine = edges.select(F.col(key).alias("user"), "word")
    theirs = edges.select(F.col(key).alias("other"), "word")
    common = pairs.join(mine, "user").join(theirs, ["other", "word"])
    return common.groupBy(*pairs.columns).agg(
        F.array_join(F.array_sort(F.collect_list("word")), SEP).alias("shared")
    )


def mutual_best_matches(best: DataFrame) -> DataFrame:
    """Unordered pairs that are each other's best match."""
    a = best.alias("a")
    b = best.select(F.col("user").alias("b_user"), F.col("other").alias("b_other"))
    both = a.join(b, (F.col("a.other") == F.col("b_user")) & (F.col("a.user") == F.col("b_other")))
    return both.where(F.col("a.user") < F.col("a.other")).select(
        F.col("a.user").alias("user_a"), F.col("a.other").alias("user_b"), F.col("a.score").alias("score")
    )


def score_histogram(best: DataFrame) -> DataFrame:
    return best.groupBy("score").agg(F.count(F.lit(1)).alias("users"))


def vocabularies(edges: DataFrame, ids: DataFrame, key: str = "uid", weight: str | None = None,
                 least_holders: int = 2) -> tuple[DataFrame, DataFrame]:
    """``(uid, words)``, each user's words as numbers from rare to common, and ``(word, holders, rank)``.

    A word's number is its ``rank``, which grows with its number of users. Words
    of a single user make no pair and are left out, unless ``least_holders`` is 1. With a ``weight`` column,
    users also have the ``weights`` of their words.
    """
    holders = edges.groupBy("word").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") >= least_holders)
    ranks = stored(holders.orderBy("holders", "word").withColumn("rank", F.monotonically_increasing_id()), "word-ranks")
    rows = edges.join(ids, key).join(ranks, "word").groupBy(F.col("ix").alias("uid"))
    if weight is None:
        users = rows.agg(F.sort_array(F.collect_list("rank")).alias("words"))
    else:
        users = rows.agg(F.sort_array(F.collect_list(F.struct("rank", F.col(weight).cast("double").alias("w")))).alias("_e"))
        users = users.select("uid", F.col("_e.rank").alias("words"), F.col("_e.w").alias("weights"))
    return stored(users, "vocabularies"), ranks


def _ranked_blocks(ranks: DataFrame, block_size: int) -> DataFrame:
    """The posting blocks of the words of :func:`vocabularies`."""
    return ranks.select(F.col("rank").alias("word"), F.ceil(F.col("holders") / F.lit(block_size)).cast("int").alias("nb"))


def exact_scores(pairs: DataFrame, users: DataFrame, others: DataFrame) -> DataFrame:
    """``(user, other, score)`` for chosen pairs of ``users`` and ``others``, both :func:`vocabularies`."""
    mine = users.select(F.col("uid").alias("user"), F.col("words").alias("_mine"))
    theirs = others.select(F.col("uid").alias("other"), F.col("words").alias("_theirs"))
    score = F.size(F.array_intersect("_mine", "_theirs")).cast("bigint")
    return pairs.join(mine, "user").join(theirs, "other").select("user", "other", score.alias("score"))


def likely_matches(asked: DataFrame, users: DataFrame, ranks: DataFrame, candidates: int, rare_holders: int) -> DataFrame:
    """``(user, other, score)``: the ``candidates`` users that share the most rare words with each of ``asked``.

    A rare word has at most ``rare_holders`` users, so the number of pairs grows
    only as fast as the vocabularies. Users without rare words have no row.
    """
    first_common = ranks.where(F.col("holders") > rare_holders).agg(F.min("rank")).first()[0]

    def rare(who: DataFrame, name: str) -> DataFrame:
        words = who.select(F.col("uid").alias(name), F.explode("words").alias("word"))
        return words if first_common is None else words.where(F.col("word") < first_common)

    blocks = _ranked_blocks(ranks.where(F.col("holders") <= rare_holders), DEFAULT_BLOCK)
    prepared = posting_blocks(rare(users, "uid"), blocks=blocks)
    pairs = _pairs_from(rare(asked, "user"), *prepared, F.col("user")).where(F.col("user") != F.col("other"))
    scores = pairs.groupBy("user", "other").agg(F.count(F.lit(1)).alias("score"))
    return exact_scores(ranked_matches(scores, candidates).select("user", "other"), asked, users)


def _words(users: DataFrame) -> list[str]:
    return [c for c in ("words", "weights", "part") if c in users.columns]


def _as_asked(users: DataFrame, least: str | None = None) -> DataFrame:
    """:func:`vocabularies` as the asked side of :func:`compared`, where nobody is matched to themself."""
    bound = F.lit(1) if least is None else F.col(least).cast("int")
    return users.select(F.col("uid").alias("user"), *_words(users), F.array("uid").alias("never"), bound.alias("least"))


def _as_others(users: DataFrame) -> DataFrame:
    return users.select("uid", F.col("uid").alias("other"), *_words(users))


def matches_from(asked: DataFrame, users: DataFrame, ranks: DataFrame | None = None,
                 block_size: int = PAIR_BLOCK_USERS) -> DataFrame:
    """``(user, other, score)``: every pair that scores at least ``least`` for ``asked`` users ``(uid, words, least)``.

    The others are those in ``users``. Callers may pass on both results of :func:`vocabularies`; ``ranks`` is not needed.
    """
    return compared(_as_asked(asked, "least"), _as_others(users), block_users=block_size)


def nearest_of(asked: DataFrame, users: DataFrame, k: int, rare_holders: int | None = None,
               block_size: int = BLOCK_USERS, barred: DataFrame | None = None) -> DataFrame:
    """``(user, other, score, rank)``: the ``k`` best others of each of the ``asked`` :func:`vocabularies`, exactly.

    Others are compared in blocks of ``block_size``, and only the ``k`` best of a group of blocks leave a task.
    Pairs ``(user, other)`` in ``barred`` are never matched.
    A word with more than ``rare_holders`` users in a block is added up for all of them at once.
    """
    never = None if barred is None else barred.withColumnRenamed("other", "uid")
    return ranked_matches(compared(_as_asked(asked), _as_others(users), k, never, block_size, rare_holders), k)


def nearest_users(edges: DataFrame, k: int, key: str = "uid", rare_holders: int | None = None,
                  block_size: int = BLOCK_USERS, barred: DataFrame | None = None) -> DataFrame:
    """``(user, rank, other, score)``: each user's ``k`` best others, exactly, without sending pairs between tasks.

    Users are compared by numbers in string order, which break ties in the same way. ``barred`` has
    pairs ``(user, other)`` that must not be matched. See :func:`nearest_of`.
    """
    ids = ordered_ids(edges, key)
    users, _ = vocabularies(edges, ids, key)
    if barred is not None:
        barred = with_ids(barred, ids, key)
    best = nearest_of(users, users, k, rare_holders, block_size, barred)
    return with_names(best.select("user", F.col("rank").cast("int"), "other", "score"), ids, key)


def prepared_vocabularies(edges: DataFrame, key: str = "uid") -> tuple[DataFrame, DataFrame, DataFrame]:
    """What :func:`nearest_to` searches, for callers (such as a stream) that search the same ``edges`` many times."""
    ids = ordered_ids(edges, key).withColumnRenamed(key, "name")
    return ids, *vocabularies(edges.withColumnRenamed(key, "name"), ids, "name", least_holders=1)


def nearest_to(chosen: DataFrame, edges: DataFrame, key: str = "uid", own: DataFrame | None = None,
               prepared: tuple[DataFrame, DataFrame, DataFrame] | None = None, asked_blocks: int | None = None) -> DataFrame:
    """``(user, other, score)``: the best match in ``edges`` for each of the chosen users' words ``(user, word)``.

    Nobody is matched to themself: to the one named like ``user``, or as ``own`` ``(user, name)`` says. For few
    chosen users, ``asked_blocks`` can be 1, so that the vocabularies are read only once.
    """
    ids, users, ranks = prepared or prepared_vocabularies(edges, key)
    words = chosen.join(ranks, "word").groupBy("user").agg(F.collect_list("rank").alias("words"))
    own = ids.withColumnRenamed("name", "user") if own is None else own.join(ids, "name").select("user", "ix")
    never = F.when(F.col("ix").isNull(), F.array().cast("array<bigint>")).otherwise(F.array("ix")).alias("never")
    asked = words.join(own, "user", "left").select("user", "words", never, F.lit(1).alias("least"))
    best = best_matches(compared(asked, _as_others(users), 1, asked_blocks=asked_blocks))
    return best.join(ids.withColumnRenamed("ix", "other"), "other").select("user", F.col("name").alias("other"), "score")


def updated_matches(old: DataFrame, edges: DataFrame, changed: DataFrame, key: str = "uid", apart: str | None = None) -> DataFrame:
    """Every user's best match in ``edges``, from the ``old`` ones ``(user, other, score)`` and the ``changed`` users.

    ``changed`` has the ``key`` of all users whose words differ from those that
    ``old`` was made from. Only they, users matched to one of them and users without
    a match are searched for anew. For everyone else, the old score is a bound that only
    changed users can reach. If the key is a struct, ``apart`` can name a field of it in which users who
    share a word are equal. Then only they are compared.
    """
    ids = ordered_ids(edges, key)
    users, _ = vocabularies(edges, ids, key)
    if apart:
        users = users.join(ids.select(F.col("ix").alias("uid"), F.col(key)[apart].alias("part")), "uid")
    moved = stored(ids.join(changed.select(key).distinct(), key, "left_semi").select(F.col("ix").alias("uid")), "changed-users")
    name = F.col(key).alias("user"), F.col("ix").alias("uid")
    known = old.join(ids.select(*name), "user").join(
        ids.select(F.col(key).alias("other"), F.col("ix").alias("other_ix")), "other"
    ).select("uid", F.col("other_ix").alias("other"), F.col("score").alias("least"))
    steady = known.join(moved, "uid", "left_anti").join(moved.withColumnRenamed("uid", "other"), "other", "left_anti")
    steady = stored(steady.join(users, "uid"), "unchanged-matches")
    anew = users.join(steady, "uid", "left_anti")
    found = compared(_as_asked(steady), _as_others(users.join(moved, "uid", "left_semi")), 1)
    kept = steady.select(F.col("uid").alias("user"), "other", F.col("least").alias("score"))
    best = best_matches(kept.unionByName(found)).unionByName(nearest_of(anew, users, 1).drop("rank"))
    return with_names(best, ids, key)


def overlap_scores_by_id(edges: DataFrame, key: str = "uid", block_size: int = PAIR_BLOCK_USERS) -> DataFrame:
    """:func:`overlap_scores`, which counts on numbers instead of the users' own ids."""
    return overlap_scores(edges, key, block_size)


def weighted_matches(edges: DataFrame, k: int = 1, key: str = "uid", weight: str = "weight", block_size: int = BLOCK_USERS) -> DataFrame:
    """``(user, rank, other, score)``: each user's ``k`` best others by the smaller of both weights, summed over shared words."""
    ids = ordered_ids(edges, key)
    users, _ = vocabularies(edges, ids, key, weight)
    best = ranked_matches(compared(_as_asked(users), _as_others(users), k, block_users=block_size), k)
    return with_names(best.select("user", F.col("rank").cast("int"), "other", "score"), ids, key)