"""All pairs of words that are one edit apart, by walking a trie that exists only as tables.

The frontier holds states (``word``, ``position``, ``node``, ``edits``): the word's first ``position`` letters turn into
the prefix ``node`` with that many edits. Level by level it is joined with the trie's edges, and a state that reaches a
leaf with one edit has found a neighbour. Three things keep the frontier within a small multiple of the vocabulary:

- Paths are compressed, so a level is a branching rather than a letter, and long words add no levels. Two words part at
  a node, and their one edit can always be placed there, so edits are tried at nodes only.
- One edit leaves half a word untouched. So the trie holds every word forwards and backwards, and a state may spend its
  edit only in the second half, where nodes have few edges (Mihov and Schulz, Computational Linguistics 2004).
- Nearness is mutual. An insertion is found as the other word's deletion, and a replacement from the smaller letter.

A node has at most one edge per letter of the alphabet, so no join pairs up the words under a common prefix.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.frames import CountedFrame
from fleetgauge.operators.joins import join_skewed

# The first character of a spelling in the trie says in which direction the word's letters follow.
FORWARDS, BACKWARDS = ">", "<"

# Ordinary words are told apart within these levels. Runs of one letter in every length branch without end, and would
# take a job for each letter, so all deeper levels are joined together.
SINGLE_LEVELS = 20


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Each ``word`` with every ``neighbour`` that differs by one inserted, deleted or replaced code point.

    Every pair comes once in each direction. The words must be different and not null; other columns are ignored.
    """
    count, shortest = words.selectExpr(
        "count(*)", "zeroifnull(min(length(word)))"
    ).first()
    frontier = _build_initial_states(words, depth=1 + shortest // 2)
    states = 2 * count
    found = []
    for _ in range(SINGLE_LEVELS):
        moved = CountedFrame.of(
            _advance_frontier(frontier, _edges(frontier, states)), made_from=states
        ).rows
        found.append(moved.where("is_leaf").select("word", "node"))
        frontier = moved.where("NOT is_leaf").drop("is_leaf")
        if not (states := frontier.count()):
            break
    else:
        found.append(_traverse_trie(frontier))
    ends = reduce(DataFrame.union, found).select(
        _decode_spelling("word").alias("a"), _decode_spelling("node").alias("b")
    )
    both_ways = (
        "array(struct(a AS word, b AS neighbour), struct(b AS word, a AS neighbour))"
    )
    return ends.selectExpr(f"inline({both_ways})").distinct()


def _build_initial_states(words: DataFrame, depth: int) -> DataFrame:
    """Both spellings of each word, at a depth above which no word may be edited."""
    spellings = F.array(
        F.concat(F.lit(FORWARDS), "word"), F.concat(F.lit(BACKWARDS), F.reverse("word"))
    )
    spelled = words.select(F.explode(spellings).alias("word"))
    return spelled.selectExpr(
        "word", f"{depth} AS position", f"left(word, {depth}) AS node", "0 AS edits"
    )


def _decode_spelling(spelling: str) -> Column:
    letters = F.substr(spelling, F.lit(2))
    return F.when(F.col(spelling).startswith(BACKWARDS), F.reverse(letters)).otherwise(
        letters
    )


def _edges(frontier: DataFrame, states: int) -> CountedFrame:
    """One level of the edge table: ``node``, ``label``, its ``first_letter``, and whether it ``is_leaf``.

    The unedited states are the words on their own paths. The words that leave a node by one letter share whatever the
    least and the greatest of them share. A word that ends at the node has a leaf with an empty label.
    """
    rests = frontier.where("edits = 0").selectExpr(
        "node", "substr(word, position + 1) AS rest"
    )
    by_letter = rests.groupBy("node", F.substring("rest", 1, 1).alias("first_letter"))
    extremes = by_letter.agg(
        F.min("rest").alias("least"), F.max("rest").alias("greatest")
    )
    shared = "array_position(zip_with(split(least, ''), split(greatest, ''), (a, b) -> a <=> b), false) - 1"
    label = f"if(least = greatest, least, left(least, int({shared}))) AS label"
    edges = extremes.selectExpr(
        "node", "first_letter", label, "least = greatest AS is_leaf"
    )
    return CountedFrame.of(edges, made_from=states).weighed(
        "octet_length(node) + octet_length(label)"
    )


def _advance_frontier(frontier: DataFrame, edges: CountedFrame) -> DataFrame:
    """Take every state along each edge of its node that it fits with at most one edit in all."""
    ready = frontier.selectExpr(
        "*",
        "substr(word, position + 1, 1) AS letter",
        "substr(word, position + 2) AS rest",
        "edits = 0 AND position BETWEEN (length(word) + 1) div 2 AND length(word) - 1 AS may_edit",
    )

    def move(is_allowed: str, wanted: str, cost: int) -> Column:
        """Use up the state's next letter, and then the ``wanted`` part of the label, with which its rest must go on."""
        fits = f"if(is_leaf, rest = {wanted}, startswith(rest, {wanted}))"
        moved = f"struct(position + 1 + length({wanted}) AS position, edits + {cost} AS edits)"
        return F.expr(f"if({is_allowed} AND {fits}, {moved}, NULL)")

    match = move("letter = first_letter", "substr(label, 2)", cost=0)
    replacement = move("may_edit AND letter < first_letter", "substr(label, 2)", cost=1)
    deletion = move("may_edit AND letter != first_letter", "label", cost=1)
    return (
        edges.joined_to(ready, "node")
        .where("may_edit OR letter = first_letter")
        .withColumn(
            "move", F.explode(F.array(F.coalesce(match, replacement), deletion))
        )
        .where("move.edits = 1 OR (move.edits = 0 AND NOT is_leaf)")
        .selectExpr(
            "word",
            "move.position",
            "concat(node, label) AS node",
            "move.edits",
            "is_leaf",
        )
    )


def _traverse_trie(frontier: DataFrame) -> DataFrame:
    """The leaves (``node``) that each ``word`` of a frontier reaches with one edit, however deep they lie.

    An unedited state meets the edges of every node on its path at once. After its edit a state can only follow the rest
    of its word, which names the leaf. Nodes meet by their hashes, but leaves are compared in full.
    """
    unedited = frontier.where("edits = 0")
    on_paths = unedited.selectExpr(
        "word", "explode(sequence(position, length(word))) AS position"
    ).selectExpr(
        "*",
        "xxhash64(left(word, position)) AS at",
        "substr(word, position + 1, 1) AS letter",
    )
    edges = on_paths.selectExpr("at", "letter AS first_letter").distinct()
    edits = "explode(transform(array('', first_letter), put -> overlay(word, put, position + 1, 1))) AS node"
    edited = (
        join_skewed(on_paths, edges, ["at"])
        .where("letter NOT IN ('', first_letter)")
        .selectExpr("word", edits)
    )
    spent = frontier.where("edits = 1").selectExpr(
        "word", "concat(node, substr(word, position + 1)) AS node"
    )
    return join_skewed(
        edited.union(spent), unedited.selectExpr("word AS node"), ["node"]
    ).select("word", "node")
