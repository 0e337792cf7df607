"""Hard negatives for contrastive training, found by bounds along a tree of anchors.

A hard negative of an anchor has another label and scores a little below a
positive, a close row of the anchor's own label.  All anchors are searched
against all rows, in blocks of both.  The anchors of a block form a minimum
spanning tree.  The score of a row at one anchor, plus or minus the length of
the edge to the next anchor times the row's norm, bounds its score there, so
only rows whose bounds overlap the window looked for are scored again.  Each
block returns its best few rows for each anchor, and those are ranked across
blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.llm.vectors import matrix
from loadcurve.session import materialize

ANCHORS_PER_BLOCK = 1024
ROWS_PER_BLOCK = 8192


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimum spanning tree: ``order`` of visits, and for each visit its parent's visit and the edge's length.

    Every point is visited after its parent; the first is its own parent.
    """
    count = len(points)
    squares = np.einsum("ij,ij->i", points, points)
    nearest, parent = np.full(count, np.inf), np.zeros(count, np.int64)
    order, parents, edges = np.zeros(count, np.int64), np.zeros(count, np.int64), np.zeros(count)
    waiting, current = np.ones(count, bool), 0
    for visit in range(count):
        order[visit], parents[visit], edges[visit] = current, parent[current], nearest[current] if visit else 0
        waiting[current] = False
        distance = np.sqrt(np.maximum(squares + squares[current] - 2 * (points @ points[current]), 0))
        closer = waiting & (distance < nearest)
        nearest[closer], parent[closer] = distance[closer], visit
        current = int(np.where(waiting, nearest, np.inf).argmin())
    return order, parents, edges


def scores_along_tree(anchors: np.ndarray, parents: np.ndarray, edges: np.ndarray, rows: np.ndarray,
                      wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
                      ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(visit, places, scores)`` of the rows that ``wanted`` can't rule out at each anchor.

    ``wanted`` takes a visit and the lower and upper bounds of all scores,
    and returns the places of the rows to score.
    """
    norms = np.sqrt(np.einsum("ij,ij->i", rows, rows))
    children = np.bincount(parents[1:], minlength=len(anchors))
    known = {0: (rows @ anchors[0], np.zeros(len(rows)))}
    for visit, (anchor, parent, edge) in enumerate(zip(anchors, parents, edges)):
        middle, slack = known[parent]
        if edge:
            # A little more than the bound, for what rounding may take away.
            slack = slack + (edge * (1 + 1e-9) * norms + 1)
        places = wanted(visit, middle - slack, middle + slack)
        scores = (rows @ anchor)[places] if 2 * len(places) > len(rows) else rows[places] @ anchor
        if visit:
            children[parent] -= 1
            if not children[parent]:
                del known[parent]
        if children[visit]:
            middle, slack = middle.copy(), slack.copy()
            middle[places], slack[places] = scores, 0
            known[visit] = middle, slack
        yield visit, places, scores.astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties by smaller id."""
    places = np.arange(len(scores))
    if len(scores) > count:
        places = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return places[np.lexsort((ids[places], -scores[places]))[:count]]


def _least_of_best(bounds: np.ndarray, count: int) -> float:
    return np.partition(bounds, -count)[-count] if len(bounds) >= count else -np.inf


def _sides(anchors: pa.Table, rows: pa.Table) -> tuple:
    anchors = anchors.sort_by("visit")
    ids, labels = (rows[name].to_numpy() for name in ("id", "label"))
    return (anchors["id"].to_numpy(), anchors["label"].to_numpy(), anchors["parent"].to_numpy(),
            anchors["edge"].to_numpy(), matrix(anchors["vector"]).astype(float), ids, labels,
            matrix(rows["vector"]).astype(float))


def _table(found: list[tuple], names: list[str]) -> pa.Table:
    columns = [np.concatenate(column) for column in zip(*found)] if found else [np.empty(0, np.int64)] * len(names)
    return pa.table(dict(zip(names, columns)))


def _positives_of_block(anchors: pa.Table, rows: pa.Table, count: int) -> pa.Table:
    names = ["anchor_id", "positive_id", "positive_score"]
    if not len(anchors) or not len(rows):
        return _table([], names)
    anchor_ids, anchor_labels, parents, edges, points, ids, labels, vectors = _sides(anchors, rows)

    def wanted(visit: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        same = np.flatnonzero((labels == anchor_labels[visit]) & (ids != anchor_ids[visit]))
        return same[high[same] >= _least_of_best(low[same], count)]

    found = []
    for visit, places, scores in scores_along_tree(points, parents, edges, vectors, wanted):
        top = best(scores, ids[places], count)
        found.append((np.full(len(top), anchor_ids[visit]), ids[places[top]], scores[top]))
    return _table(found, names)


def _negatives_of_block(anchors: pa.Table, rows: pa.Table, count: int, least: int, most: int) -> pa.Table:
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    if not len(anchors) or not len(rows):
        return _table([], names)
    anchor_ids, anchor_labels, parents, edges, points, ids, labels, vectors = _sides(anchors, rows)
    positives = anchors.sort_by("visit")["positives"].to_pylist()

    def wanted(visit: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        other = np.flatnonzero(labels != anchor_labels[visit])
        low, high = 100 * low[other], 100 * high[other]
        chosen = np.zeros(len(other), bool)
        for score in {positive["positive_score"] for positive in positives[visit]}:
            inside = (low >= least * score) & (high <= most * score)
            chosen |= (high >= max(least * score, _least_of_best(low[inside], count))) & (low <= most * score)
        return other[chosen]

    found = []
    for visit, places, scores in scores_along_tree(points, parents, edges, vectors, wanted):
        for positive in positives[visit]:
            score = positive["positive_score"]
            window = np.flatnonzero((100 * scores >= least * score) & (100 * scores <= most * score))
            top = window[best(scores[window], ids[places[window]], count)]
            found.append((np.full(len(top), anchor_ids[visit]), np.full(len(top), positive["positive_id"]),
                          np.full(len(top), score), ids[places[top]], scores[top]))
    return _table(found, names)


def _tree_of_block(anchors: pa.Table) -> pa.Table:
    order, parents, edges = spanning_tree(matrix(anchors["vector"]).astype(float))
    return (anchors.take(pa.array(order)).append_column("visit", pa.array(np.arange(len(order))))
            .append_column("parent", pa.array(parents)).append_column("edge", pa.array(edges)))


def _block(count: int, size: int) -> tuple[int, Column]:
    blocks = max(1, -(-count // size))
    return blocks, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")


def _ranked(found: DataFrame, group: list[str], score: str, other: str, count: int) -> DataFrame:
    """The ``count`` best of each group; Spark cuts each task's rows to as many before it shuffles them."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50,
                   most: int = 95) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``rows`` has ``id`` and ``label`` (whole numbers), ``vector`` (array of
    whole numbers, all of one length) and ``anchor`` (whether the row is one).
    The score of two rows is their inner product, exact below 2**53; higher
    scores come first, ties by smaller id.  An anchor's ``positives`` are its
    first rows of its own label, itself left out.  For each positive, the
    first ``negatives`` rows of other labels are returned whose score lies
    between ``least`` and ``most`` percent of the positive's.

    Rows with a null take no part.  Of rows that repeat an id, the one with
    the least label and vector counts.  Other columns are ignored.  Anchors
    without a positive, and positives without a negative, have no rows.
    """
    columns = ["id", "label", "vector", "anchor"]
    rows = materialize(rows.select(F.col("id").cast("long"), F.col("label").cast("long"), "vector", "anchor")
                       .dropna().groupBy("id").agg(F.min(F.struct(*columns[1:])).alias("row")).select("id", "row.*"))
    count, anchor_count = rows.agg(F.count("*"), F.count_if("anchor")).first()
    anchor_blocks, anchor_block = _block(anchor_count, ANCHORS_PER_BLOCK)
    row_blocks, row_block = _block(count, ROWS_PER_BLOCK)
    blocks = ["anchor_block", "row_block"]

    anchors = rows.where("anchor").select("id", "label", "vector", anchor_block.alias("anchor_block"))
    tree = materialize(anchors.groupBy("anchor_block").applyInArrow(
        _tree_of_block, "id long, label long, vector array<long>, anchor_block int, visit long, parent long, edge double"))
    dealt_rows = rows.select("id", "label", "vector", row_block.alias("row_block"),
                             F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1))).alias("anchor_block"))

    def search(anchors: DataFrame, of_block: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        dealt = anchors.withColumn("row_block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))))
        return dealt.groupBy(*blocks).cogroup(dealt_rows.groupBy(*blocks)).applyInArrow(of_block, schema)

    close = search(tree, lambda a, r: _positives_of_block(a, r, positives),
                   "anchor_id long, positive_id long, positive_score long")
    close = _ranked(close, ["anchor_id"], "positive_score", "positive_id", positives)
    close = close.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    # An anchor without positives stays in the tree, whose other anchors may hang on it.
    known = tree.join(close, "id", "left").withColumn(
        "positives", F.coalesce("positives", F.array().cast("array<struct<positive_id long, positive_score long>>")))
    found = search(known, lambda a, r: _negatives_of_block(a, r, negatives, least, most),
                   "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score")
