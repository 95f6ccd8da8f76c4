"""Stored k-means models: loading, checking and scoring.

A model is a handful of centre rows, so it is read to the driver once and scored as
literal centres inside an unrolled distance expression: scoring is a narrow
projection with no shuffle and no broadcast join.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmenta.functions.vectors import UNROLL_CELLS, nearest
from segmenta.sources.lines import FEATURE_WIDTHS


@dataclass
class StoredModel:
    model_id: str
    dataset: str
    centers: list[list[float]]
    clusters: list[int] = field(default_factory=list)

    @property
    def width(self) -> int:
        return len(self.centers[0])

    @property
    def width_ok(self) -> bool:
        return {FEATURE_WIDTHS.get(self.dataset)} == {len(c) for c in self.centers}


def load_models(model_centers: DataFrame) -> dict[str, StoredModel]:
    """Every model, centres ordered by cluster. Centres of different widths make ``width_ok`` false."""
    rows = (model_centers.select("model_id", "dataset", "cluster", "center")
            .dropDuplicates(["model_id", "cluster"]).orderBy("model_id", "cluster").collect())
    models: dict[str, StoredModel] = {}
    for r in rows:
        m = models.setdefault(r["model_id"], StoredModel(r["model_id"], r["dataset"], []))
        m.centers.append([float(v) for v in r["center"]])
        m.clusters.append(r["cluster"])
    return models


def load_model(model_centers: DataFrame, model_id: str) -> StoredModel:
    models = load_models(model_centers.where(F.col("model_id") == model_id))
    if model_id not in models:
        raise ValueError(f"model {model_id} has no rows")
    m = models[model_id]
    if not m.width_ok:
        raise ValueError(f"model {model_id} has width {m.width}, its feed {m.dataset} needs "
                         f"{FEATURE_WIDTHS.get(m.dataset)}")
    return m


def stored_number(position: Column, clusters: list[int] | None) -> Column:
    """The cluster number of a centre's position; a model's numbering may have gaps."""
    if not clusters or clusters == list(range(len(clusters))):
        return position.cast("int")
    return F.get(F.array(*[F.lit(c) for c in clusters]), position).cast("int")


def score(df: DataFrame, centers: list[list[float]], keep: list[str], clusters: list[int] | None = None) -> DataFrame:
    """``keep`` columns plus the nearest ``cluster`` and its ``distance``; ties to the lowest."""
    near = nearest("features", centers)
    return df.select(*keep, near.alias("_n")).select(
        *keep, stored_number(F.col("_n.cluster"), clusters).alias("cluster"), F.col("_n.distance").alias("distance"))


def score_all(lines: DataFrame, models: list[StoredModel], keep: list[str]) -> DataFrame:
    """Score each row with every model of its feed in one pass.

    Each row gets an array of (model, cluster, distance), one per model of its feed,
    which is exploded: one scan and one projection whatever the number of models.
    """
    by_feed: dict[str, list[StoredModel]] = {}
    for m in models:
        by_feed.setdefault(m.dataset, []).append(m)
    scores = None
    # All models share one generated method, so their written-out distances share one budget.
    unroll = sum(len(m.centers) * m.width for m in models) <= UNROLL_CELLS
    for feed_name, ms in by_feed.items():
        near = [nearest("features", m.centers, unroll) for m in ms]
        arr = F.array(*[F.struct(F.lit(m.model_id).alias("model_id"), F.struct(
            stored_number(n["cluster"], m.clusters).alias("cluster"), n["distance"].alias("distance")).alias("n"))
                        for m, n in zip(ms, near)])
        on = F.col("dataset") == feed_name
        scores = F.when(on, arr) if scores is None else scores.when(on, arr)
    return (lines.where(F.col("dataset").isin(*by_feed)).select(*keep, F.explode(scores).alias("_s"))
            .select(*keep, F.col("_s.model_id").alias("model_id"), F.col("_s.n.cluster").cast("int").alias("cluster"),
                    F.col("_s.n.distance").alias("distance")))


def nearest_cols(model: StoredModel) -> Column:
    """The nearest centre's cluster number as an int column."""
    return stored_number(nearest("features", model.centers)["cluster"], model.clusters)
