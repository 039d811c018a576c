"""Hard negatives: for an anchor and a vector like it, vectors of another label that score nearly as high.

Both searches are joins with a threshold.  Within a block of vectors each
dimension has a list of the vectors that it is indexed for.  A vector's last
dimensions are left out of the lists as long as they alone, by their norm,
could not lift any score to the threshold.  Scores are added up along the
lists, pairs are dropped once the norms of what is left can't bring them to
the threshold, and the others are computed in full.  The threshold starts
high and is lowered for the anchors that have not found enough.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.vectors import dealt, matrix, measured, to_all
from flightdeck.operators.ranking import top_k_per_group
from flightdeck.session import checkpointed

# Dimensions whose scores are added up in one step.
STEP = 8
# Thresholds for vectors like an anchor, as shares of the highest score possible in a block.
LEVELS = (0.5, 0.35, 0.25, 0.15, 0.05, -np.inf)


def _norms_left(x: np.ndarray) -> np.ndarray:
    """Per row, the norm of what follows each multiple of ``STEP`` dimensions."""
    squares = np.add.reduceat(x * x, np.arange(0, x.shape[1], STEP), axis=1)
    left = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.column_stack([left, np.zeros(len(x))]))


def pairs_above(queries: np.ndarray, x: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of rows of ``queries`` and ``x`` whose inner product is at least ``least`` of the query.

    Returns positions in both and the products, exact for whole numbers.
    """
    query_left, left = _norms_left(queries), _norms_left(x)
    # What a row has left must be at least this long to reach a threshold by itself.
    with np.errstate(divide="ignore", invalid="ignore"):
        enough = np.where(least[:, None] <= 0, -np.inf, least[:, None] / query_left).min(0, initial=np.inf)
    steps = (left >= enough * (1 - 1e-9))[:, :-1].sum(1)
    order = np.argsort(-steps, kind="stable")
    x, left, steps = x[order], left[order], steps[order]
    scores = np.zeros((len(queries), len(x)))
    for step in range(steps.max(initial=0)):
        listed, part = np.searchsorted(-steps, -step), slice(step * STEP, (step + 1) * STEP)
        scores[:, :listed] += queries[:, part] @ x[:listed, part].T
    highest = scores + query_left[:, steps] * left[np.arange(len(x)), steps]
    query, row = np.nonzero(highest * (1 + 1e-9) + 1e-6 >= least[:, None])
    exact = scores[query, row]
    unfinished = np.flatnonzero(steps[row] < left.shape[1] - 1)
    for some in np.array_split(unfinished, len(unfinished) // 65_536 + 1):
        exact[some] = np.einsum("ij,ij->i", queries[query[some]], x[row[some]])
    held = exact >= least[query]
    return query[held], order[row[held]], exact[held]


def _scored(anchors: pa.Table, rows: pa.Table, active: np.ndarray, least: np.ndarray) -> pd.DataFrame:
    """Scores of at least ``least`` between the ``active`` anchors and ``rows``, best first."""
    query, row, score = pairs_above(matrix(anchors["x"])[active], matrix(rows["x"]), least)
    found = pd.DataFrame({"query": active[query], "vec_id": rows["vec_id"].to_numpy()[row], "score": score.astype("i8")})
    found["alike"] = anchors["label"].to_numpy()[found["query"]] == rows["label"].to_numpy()[row]
    found["anchor_id"] = anchors["anchor_id"].to_numpy()[found["query"]]
    return found[found["anchor_id"] != found["vec_id"]].sort_values(["score", "vec_id"], ascending=[False, True])


def _positives(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of each anchor's own label in one block."""
    done, active = [], np.arange(len(anchors) if len(rows) else 0)
    if len(active):
        norms = np.linalg.norm(matrix(anchors["x"]), axis=1)
        longest = np.linalg.norm(matrix(rows["x"]), axis=1).max()
    for level in LEVELS:
        if not len(active):
            break
        least = level * (norms[active] * longest + 1)
        found = _scored(anchors, rows, active, least)
        found = found[found["alike"]].groupby("query").head(k)
        counts = found.groupby("query").size()
        filled = counts.index[(counts == k) | (level == LEVELS[-1])]
        done.append(found[found["query"].isin(filled)])
        active = np.setdiff1d(active, filled)
    return _table(done, ["anchor_id", "vec_id", "score"])


def _negatives(anchors: pa.Table, rows: pa.Table, k: int, lowest: int) -> pa.Table:
    """The ``k`` best rows of other labels in each positive's window in one block."""
    positives = anchors["positives"].combine_chunks()
    windows = pd.DataFrame(
        {
            "query": np.repeat(np.arange(len(anchors)), positives.value_lengths().to_numpy()),
            "positive_id": positives.flatten().field("vec_id").to_numpy(),
            "positive_score": positives.flatten().field("score").to_numpy(),
        }
    )
    # No row scores between a part of a negative number and that number.
    windows = windows[windows["positive_score"] >= 0] if len(rows) else windows[:0]
    done = []
    for share in np.linspace(100, lowest, 5)[1:]:
        if not len(windows):
            break
        last = windows.groupby("query")["positive_score"].min()
        found = _scored(anchors, rows, last.index.to_numpy(), last.to_numpy() * share / 100 * (1 - 1e-12))
        found = found[~found["alike"]].merge(windows, on="query")
        inside = (lowest * found["positive_score"] <= 100 * found["score"]) & (found["score"] <= found["positive_score"])
        window = ["query", "positive_id"]
        found = found[inside].sort_values(["score", "vec_id"], ascending=[False, True]).groupby(window).head(k)
        counts = found.groupby(window)["score"].transform("size")
        full = found[(counts == k) | (share == lowest)]
        done.append(full)
        filled = pd.MultiIndex.from_frame(full[window])
        windows = windows[~pd.MultiIndex.from_frame(windows[window]).isin(filled)]
    return _table(done, ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])


def _table(frames: list[pd.DataFrame], columns: list[str]) -> pa.Table:
    return pa.table({c: pa.array(np.concatenate([np.zeros(0, "i8"), *(f[c] for f in frames)]), pa.int64()) for c in columns})


def hard_negatives(
    points: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    lowest: int = 80,
    block_rows: int = 4096,
) -> DataFrame:
    """For each anchor and each of its ``positives``, the best ``negatives`` in the positive's window.

    ``points`` has ``vec_id``, ``label`` and ``x``, whole numbers; ``anchors``
    holds those of them to work on.  A row's score is its inner product with the
    anchor.  The positives of an anchor are its best other rows of the same
    label.  The window of a positive holds the rows of other labels that score
    between ``lowest`` per cent of its score and its score.  Equal scores go by the
    smaller ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Empty windows have no rows.
    Rows without a label take no part.  Ids must be unique.  Shorter vectors
    count as ending in zeros.

    Points and anchors meet in blocks of about ``block_rows`` of each, whatever
    their labels.
    """
    points, n, _ = measured(points.where("label is not null").select("vec_id", F.col("label").cast("long"), "x"))
    asked = points.join(anchors.select("vec_id"), "vec_id", "left_semi")
    # Named anew, or Spark takes these columns for those of the rows they meet.
    asked = asked.select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("label"), F.col("x").alias("x"))
    part, parts = dealt("vec_id", n, block_rows)
    group, groups = dealt("anchor_id", asked.count(), block_rows)
    # Dealt once for both searches.
    rows = points.select(part.alias("part"), to_all(groups).alias("group"), "*")
    rows = rows.repartition("part", "group").transform(checkpointed).groupBy("part", "group")

    def search(anchors: DataFrame, task: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        spread = anchors.select(to_all(parts).alias("part"), group.alias("group"), "*")
        return spread.groupBy("part", "group").cogroup(rows).applyInArrow(task, schema)

    alike = search(asked, partial(_positives, k=positives), "anchor_id long, vec_id long, score long")
    alike = top_k_per_group(alike, ["anchor_id"], positives, F.desc("score"), F.asc("vec_id"))
    alike = alike.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    found = search(
        asked.join(alike, "anchor_id"),
        partial(_negatives, k=negatives, lowest=lowest),
        "anchor_id long, positive_id long, positive_score long, vec_id long, score long",
    )
    ranked = top_k_per_group(found, ["anchor_id", "positive_id"], negatives, F.desc("score"), F.asc("vec_id"))
    return ranked.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
