"""Model inputs and the preprocessing fitted on training rows.

Fill values, vocabularies and scales are learned with SQL aggregates (exact
median, mode with a code-point tie-break, population deviation) and then
frozen into an MLlib ``PipelineModel``: a ``SQLTransformer`` with the fill
constants, ``StringIndexerModel``s built from the learned vocabularies, one-hot
encoders whose extra "unseen" slot is dropped (so an unseen value sets no
indicator), and a ``VectorAssembler``.  The same fitted model encodes
validation, test and scored rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import ElementwiseProduct, OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake import functions as fx
from flightlake.schema import CATEGORICAL_FEATURES, MODEL_INPUTS, NUMERIC_FEATURES


class ForbiddenInputError(ValueError):
    """A column outside the model inputs was requested as one."""


def assemble_inputs(df: DataFrame, inputs: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Exactly the model inputs, in order, from a feature table or scored rows.

    Calendar inputs and the route are derived; an input absent from ``df``
    becomes NULL; numbers are doubles.  ``keep`` columns (ids, label) are
    placed first (an input named in ``keep`` appears once).  Any name outside the
    model inputs raises ForbiddenInputError, so no outcome gets in under another name.
    """
    inputs = list(inputs or MODEL_INPUTS)
    bad = [c for c in inputs if c not in MODEL_INPUTS]
    if bad:
        raise ForbiddenInputError(f"not known before departure, so no model input: {', '.join(bad)}")
    have = set(df.columns)

    def col(name: str):
        return F.col(name) if name in have else F.lit(None)

    derived = fx.calendar_columns(col("flight_date"), col("sched_dep_minute"), col("origin"), col("destination"))
    out = []
    for name in inputs:
        if name in derived:
            expr = derived[name]
        else:
            expr = col(name)
        if name in CATEGORICAL_FEATURES:
            out.append(expr.cast("string").alias(name))
        else:
            out.append(expr.cast("double").alias(name))
    kept = [F.col(c) for c in (keep or []) if c not in inputs]
    return df.select(*kept, *out)


def _unpivot(df: DataFrame, columns: list[str], value_type: str) -> DataFrame:
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(value_type).alias("value")) for c in columns]))
    return df.select(pairs.alias("_p")).select("_p.feature", "_p.value")


def categorical_modes(train: DataFrame, columns: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Per categorical input, its most frequent non-null training value (ties:
    smallest in code-point order)."""
    counts = _unpivot(train, columns, "string").filter(F.col("value").isNotNull()).groupBy("feature", "value").count()
    best = counts.groupBy("feature").agg(F.min(F.struct((-F.col("count")).alias("_n"), F.col("value"))).alias("_b"))
    return best.select("feature", F.col("_b.value").alias("fill_value"))


def numeric_medians(train: DataFrame, columns: list[str] = NUMERIC_FEATURES, approximate: bool = False,
                    accuracy: int = 100000) -> DataFrame:
    """Per numeric input with a non-null training value: its exact median (mean
    of the two middle values for an even count), or an approximate one.

    The exact median takes two passes.  The first brackets the middle ranks with
    approximate quantiles; the second counts the values below the bracket and
    ranks only those inside it, about 1 in 5,000.
    """
    values = _unpivot(train, columns, "double").filter(F.col("value").isNotNull())
    if approximate:
        return values.groupBy("feature").agg(F.count(F.lit(1)).alias("count"), F.percentile_approx("value", 0.5, accuracy).alias("fill_value"))
    margin = 10 / accuracy
    brackets = values.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("value", [0.5 - margin, 0.5 + margin], accuracy).alias("ends")).collect()
    if not brackets:
        return values.groupBy("feature").agg(F.count(F.lit(1)).alias("count"), F.max("value").alias("fill_value"))
    of_feature = lambda constants: F.create_map(*[F.lit(x) for pair in constants.items() for x in pair])[F.col("feature")]
    low, high = (of_feature({r["feature"]: r["ends"][i] for r in brackets}) for i in (0, 1))
    # Values under the bracket share one null entry, which sorts first.
    inside = values.filter(F.col("value") <= high).select("feature", F.when(F.col("value") >= low, F.col("value")).alias("value"))
    upto = F.sum("rows").over(Window.partitionBy("feature").orderBy(F.col("value").asc_nulls_first()))
    ranked = inside.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows")).withColumn("upto", upto)
    ranked = ranked.withColumn("n", of_feature({r["feature"]: r["n"] for r in brackets}))
    at_rank = lambda rank: F.min(F.when(F.col("upto") >= rank, F.col("value")))
    middle = (at_rank(F.ceil(F.col("n") / 2)) + at_rank(F.floor(F.col("n") / 2) + 1)) / 2
    return ranked.groupBy("feature").agg(F.first("n").cast("long").alias("count"), middle.alias("fill_value"))


def vocabularies(train_filled: DataFrame, columns: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Distinct filled training categories per input with their count."""
    return _unpivot(train_filled, columns, "string").filter(F.col("value").isNotNull()).groupBy("feature", "value").count()


@dataclass
class Preprocessing:
    """Learned preprocessing constants; small, driver-side."""

    categorical_fill: dict
    numeric_fill: dict
    vocab: dict
    category_counts: dict = field(default_factory=dict)
    train_rows: int = 0

    @property
    def numeric_kept(self) -> list[str]:
        return [c for c in NUMERIC_FEATURES if c in self.numeric_fill]

    def encoded_names(self) -> list[str]:
        """Name of each position of the encoded vector."""
        names = [f"{c}={v}" for c in CATEGORICAL_FEATURES for v in self.vocab.get(c, [])]
        return names + self.numeric_kept

    def layout(self) -> list[tuple]:
        """(position, feature, category, kind, numeric_fill) per encoded position."""
        rows = []
        pos = 0
        for c in CATEGORICAL_FEATURES:
            for v in self.vocab.get(c, []):
                rows.append((pos, c, v, "indicator", None))
                pos += 1
        for c in self.numeric_kept:
            rows.append((pos, c, None, "numeric", float(self.numeric_fill[c])))
            pos += 1
        return rows


def fit_preprocessing(train: DataFrame, approximate_medians: bool = False) -> Preprocessing:
    """Learn fills, vocabularies and category counts from training inputs.

    Only per-feature constants reach the driver: 4 modes, at most 17 medians,
    and the vocabularies (bounded by the number of codes and routes).
    """
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    modes = {r["feature"]: r["fill_value"] for r in categorical_modes(train).collect()}
    medians = {r["feature"]: r["fill_value"] for r in numeric_medians(train, approximate=approximate_medians).collect()}
    filled = train.select(*[F.coalesce(F.col(c), F.lit(modes.get(c))).alias(c) for c in CATEGORICAL_FEATURES])
    vocab_rows = vocabularies(filled).collect()
    vocab: dict = {c: [] for c in CATEGORICAL_FEATURES}
    counts: dict = {}
    for r in vocab_rows:
        vocab[r["feature"]].append(r["value"])
        counts[(r["feature"], r["value"])] = r["count"]
    for c in vocab:
        vocab[c] = sorted(vocab[c])
    n = train.count()
    train.unpersist()
    return Preprocessing(modes, medians, vocab, counts, n)


def _sql_text(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def fill_statement(prep: Preprocessing) -> str:
    """SQLTransformer statement filling nulls with the learned constants."""
    parts = []
    for c in CATEGORICAL_FEATURES:
        fill = prep.categorical_fill.get(c)
        value = f"coalesce(`{c}`, {_sql_text(fill)})" if fill is not None else f"`{c}`"
        parts.append(f"{value} AS `{c}__filled`")
    for c in prep.numeric_kept:
        parts.append(f"coalesce(CAST(`{c}` AS DOUBLE), CAST('{float(prep.numeric_fill[c])!r}' AS DOUBLE)) AS `{c}__filled`")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def build_encoder(prep: Preprocessing, sample: DataFrame, output: str = "features") -> PipelineModel:
    """The fitted encoding as a PipelineModel (fill, index, one-hot, assemble).

    ``sample`` (any rows with the input columns, e.g. train) only lets the
    one-hot encoders read the index metadata.  The indexers keep unseen values
    as an extra last index; the encoders drop the last slot, so an unseen value
    sets no indicator and every training category keeps its own.
    """
    fill = SQLTransformer(statement=fill_statement(prep))
    indexers = [
        StringIndexerModel.from_labels(prep.vocab.get(c) or ["__none__"], inputCol=f"{c}__filled", outputCol=f"{c}__index",
                                       handleInvalid="keep")
        for c in CATEGORICAL_FEATURES
    ]
    staged = PipelineModel([fill, *indexers]).transform(sample.limit(1))
    encoder = OneHotEncoder(
        inputCols=[f"{c}__index" for c in CATEGORICAL_FEATURES],
        outputCols=[f"{c}__onehot" for c in CATEGORICAL_FEATURES],
        dropLast=True,
        handleInvalid="error",
    ).fit(staged)
    assembler = VectorAssembler(
        inputCols=[f"{c}__onehot" for c in CATEGORICAL_FEATURES if prep.vocab.get(c)] + [f"{c}__filled" for c in prep.numeric_kept],
        outputCol=output,
        handleInvalid="keep",
    )
    return PipelineModel([fill, *indexers, encoder, assembler])


def encoded_scales(train: DataFrame, prep: Preprocessing) -> list[float]:
    """Population standard deviation of each encoded column over train rows
    (1.0 where it is 0).  Indicator deviations come from category counts,
    numeric ones from one aggregate over the filled columns."""
    n = prep.train_rows
    scales = []
    for c in CATEGORICAL_FEATURES:
        for v in prep.vocab.get(c, []):
            p = prep.category_counts.get((c, v), 0) / n if n else 0.0
            sd = (p * (1 - p)) ** 0.5
            scales.append(sd if sd > 0 else 1.0)
    if prep.numeric_kept:
        aggs = [F.stddev_pop(F.coalesce(F.col(c).cast("double"), F.lit(float(prep.numeric_fill[c])))).alias(c) for c in prep.numeric_kept]
        row = train.agg(*aggs).first()
        for c in prep.numeric_kept:
            sd = row[c] or 0.0
            scales.append(sd if sd > 0 else 1.0)
    return scales


def scaler(scales: list[float], input_col: str = "features", output_col: str = "scaled_features") -> ElementwiseProduct:
    """Divide each encoded column by its scale, without centring (zeros stay zero)."""
    return ElementwiseProduct(scalingVec=Vectors.dense([1.0 / s for s in scales]), inputCol=input_col, outputCol=output_col)
